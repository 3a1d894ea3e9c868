"""Entity resolution for owner records that refer to the same person or firm.

The roll has one record per parcel and owner, each entered separately. Resolution has three steps:

1. Repair names using other records with the same owner id or mailing address: replace a rare
   spelling with a more common one, and expand an initial if only one name at the address matches.
2. Link records with equal repaired names if they also share an address, an owner id or a parcel.
   The last two track an owner across address changes. Firms can match on name alone; people
   cannot. Links are transitive.
3. Build each entity's golden record from its most frequent name and latest complete address.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.labels import normalise_owner_name, owner_name, zip5
from lotline.functions.postal import standard_line
from lotline.functions.text import (
    WHITESPACE_PATTERN,
    extract_designators,
    bounded_edit_distance,
    concat_nonblank,
    normalise_text,
)
from lotline.operators.dedup import keep_first, top_n_per_group
from lotline.operators.fill import correct_typos, fill_nulls_from_group
from lotline.operators.graph import find_connected_groups
from lotline.operators.joins import large_join
from lotline.operators.lookups import lookup_join
from lotline.operators.similarity import find_similar_pairs
from lotline.operators.tables import ensure_min_partitions
from lotline.plans.linking.standardize import standardize, written_owner_address
from lotline.schemas import BY_OWNER, OWNER_KEY
from lotline.scratch import checkpoint
from lotline.sources.tables import read_table

NAME_SIMILARITY = 0.7

# Relatives share a surname and an address, and may have first names one letter apart. So a first
# name is treated as a typo only if the other is this many times as frequent on the whole roll.
FIRST_NAME_TYPO_RATIO = 10

# Names beyond this edit distance are different owners, even if they share an owner id.
MAX_EDITS_SAME_OWNER_ID = 2

# Blocks (same ZIP and house or box number) up to this size are screened pairwise for repair
# candidates. Larger blocks skip screening and always go through the repair.
SCREENED_RECORDS = 16

_NAME_COLUMNS = ["first", "middle", "last", "generation"]
_LOCATION_KEY = ["spot", "street_name"]
_ADDRESS_COLUMNS = ["street", "city", "state", "zip5"]


def similar_owner_pairs(
    spark: SparkSession, data_dir: str, threshold: float = NAME_SIMILARITY
) -> DataFrame:
    """Return pairs of near-duplicate owner names within a mailing ZIP, with similarity scores."""
    names = read_table(spark, data_dir, "roll_owner").select(
        zip5("mail_zip").alias("zip5"), normalise_owner_name().alias("name")
    )
    return find_similar_pairs(names, ["zip5"], "name", threshold)


def resolve_owners(owners: DataFrame, links: DataFrame) -> DataFrame:
    """Return each owner record with its entity and that entity's canonical name and address."""
    # Link records by a surrogate id. The checkpoint keeps it stable, and it is not in the output.
    row_id = F.monotonically_increasing_id()
    records = checkpoint(
        _build_owner_profiles(owners, links).withColumn("member", row_id)
    )
    names = _repair_names(
        records.select("member", "record", "spot", "street_name", *_NAME_COLUMNS)
    )
    keys = names.select("member", F.explode(_match_keys()).alias("key")).dropna()
    linked = checkpoint(
        find_connected_groups(keys).filter(F.col("member") != F.col("group"))
    )
    members = linked.union(linked.select("group").distinct().select("group", "group"))
    records = checkpoint(
        records.select(
            "member", "record", "first", "last", "name", *_ADDRESS_COLUMNS, "last_seen"
        ).join(members.hint("merge"), "member", "left")
    )
    matched = records.filter(F.col("group").isNotNull())
    singletons = _build_singleton_entities(records.filter(F.col("group").isNull()))
    resolved = large_join(matched, _build_golden_records(matched), ["group"]).select(
        *singletons.columns
    )
    return resolved.union(singletons).select(
        "record.*", *singletons.drop("record").columns
    )


def owner_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve owner records to people and firms, tolerating typos, initials and address changes.

    `entity_id` is the key of the entity's first record.
    """
    owners = ensure_min_partitions(read_table(spark, data_dir, "roll_owner"))
    return resolve_owners(owners, read_table(spark, data_dir, "parcel_to_owner"))


def _build_owner_profiles(owners: DataFrame, links: DataFrame) -> DataFrame:
    """Normalize each record's name and address, and add when it was last linked to its parcel."""
    last_seen = links.groupBy(*BY_OWNER).agg(
        F.struct(F.max("roll_yr").alias("year"), F.max("sale_date")).alias("last_seen")
    )
    house_or_box = F.coalesce("house_number", F.concat(F.lit("BOX "), "box_number"))
    raw_name = concat_nonblank(owner_name(), "owner_name_suffix")
    owners = owners.join(last_seen.hint("merge"), BY_OWNER, "left")
    return standardize(owners.withColumns(written_owner_address())).select(
        F.struct(*OWNER_KEY).alias("record"),
        _normalize_name_part("owner_first_name").alias("first"),
        F.left(_normalize_name_part("owner_initial_name"), F.lit(1)).alias("middle"),
        _normalize_name_part("owner_last_name").alias("last"),
        _normalize_name_part("owner_name_suffix").alias("generation"),
        F.nullif(F.regexp_replace(raw_name, WHITESPACE_PATTERN, " "), F.lit("")).alias(
            "name"
        ),
        F.concat("zip5", F.lit(" "), house_or_box).alias("spot"),
        F.nvl2("house_number", "street_name", F.lit("")).alias("street_name"),
        standard_line().alias("street"),
        *("city", "state", "zip5", "last_seen"),
    )


def _normalize_name_part(column: str) -> Column:
    """Normalize case and punctuation: "O'Neil & Sons, Inc." becomes 'ONEIL AND SONS INC'."""
    expanded = F.replace(F.translate(column, ".'", ""), F.lit("&"), F.lit(" AND "))
    return normalise_text(F.regexp_replace(expanded, r"[^\p{L}\p{M}\p{N}]+", " "))


def _repair_names(records: DataFrame) -> DataFrame:
    is_person = F.col("first").isNotNull()
    records = records.withColumns(
        {
            "initial": F.coalesce(F.left("first", F.lit(1)), F.lit("")),
            "first": F.when(F.length("first") > 1, F.col("first")),
            "middle": F.when(is_person, F.col("middle")),
            "generation": F.when(is_person, F.col("generation")),
        }
    )
    records = checkpoint(_standardize_last_name(records))

    repair_cols = ["street_name", "first", "middle", "last"]
    original = F.struct("spot", "initial", *repair_cols).alias("written")
    candidates = lookup_join(
        records, _find_repair_candidate_blocks(records), ["spot"], "left_semi"
    )
    variants = candidates.select(original).distinct().select("*", "written.*")
    variants = _repair_at_each_place(checkpoint(variants), records)
    repaired = F.struct(*repair_cols)
    changed = variants.filter(
        repaired != F.struct(*(f"written.{name}" for name in repair_cols))
    )
    repairs = changed.select("written", repaired.alias("repaired"))
    records = lookup_join(records.select("*", original), repairs, ["written"], "left")
    return records.withColumns(
        {name: F.coalesce(f"repaired.{name}", name) for name in repair_cols}
    )


def _find_repair_candidate_blocks(records: DataFrame) -> DataFrame:
    """Return the blocking keys (`spot`: ZIP and number) that `_repair_at_each_place` could affect.

    Repairs never cross blocks, and the first repair in a block needs a pair of unmodified records.
    """
    record = F.struct("street_name", "initial", "first", "middle", "last").alias("peer")
    keyed = records.filter(F.col("spot").isNotNull()).select("spot", record)
    capped = top_n_per_group(keyed, ["spot"], ["spot"], SCREENED_RECORDS + 1, "_rank")
    blocks = capped.groupBy("spot").agg(F.collect_list("peer").alias("peers"))
    has_pair = F.exists(
        "peers",
        lambda row: F.exists("peers", lambda peer: _is_repair_candidate(row, peer)),
    )
    size = F.size("peers")
    return blocks.filter((size > 1) & ((size > SCREENED_RECORDS) | has_pair)).select(
        "spot"
    )


def _is_repair_candidate(row: Column, peer: Column) -> Column:
    """Check the necessary conditions for `_repair_at_each_place` to repair `row` from `peer`."""

    def is_equal(name: str) -> Column:
        return row[name] == peer[name]

    def can_fill(name: str) -> Column:
        return row[name].isNull() & peer[name].isNotNull()

    def may_be_typo(name: str) -> Column:
        edits = bounded_edit_distance(row[name], peer[name], 2)
        may_be_transposition = F.length(row[name]) == F.length(peer[name])
        return F.when(may_be_transposition, edits > 0).otherwise(edits == 1)

    can_repair_given_name = (
        may_be_typo("first")
        | (is_equal("initial") & can_fill("first"))
        | (is_equal("first") & can_fill("middle"))
    )
    can_repair_name = F.when(is_equal("last"), can_repair_given_name).when(
        is_equal("initial"), may_be_typo("last")
    )
    can_repair_street = may_be_typo("street_name") | (
        is_equal("last") & can_fill("street_name")
    )
    return F.when(is_equal("street_name"), can_repair_name).otherwise(can_repair_street)


def _repair_at_each_place(ways: DataFrame, records: DataFrame) -> DataFrame:
    ways = checkpoint(fill_nulls_from_group(ways, "street_name", ["spot", "last"]))
    ways = checkpoint(correct_typos(ways, "street_name", ["spot"], counted_in=records))
    ways = checkpoint(
        correct_typos(ways, "last", [*_LOCATION_KEY, "initial"], counted_in=records)
    )
    ways = correct_typos(
        ways, "first", [*_LOCATION_KEY, "last"], FIRST_NAME_TYPO_RATIO, 4, records
    )
    ways = fill_nulls_from_group(
        checkpoint(ways), "first", [*_LOCATION_KEY, "last", "initial"]
    )
    return fill_nulls_from_group(ways, "middle", [*_LOCATION_KEY, "last", "first"])


def _standardize_last_name(records: DataFrame) -> DataFrame:
    """Replace each last name with the most frequent for its owner id, unless clearly different."""
    records = records.withColumn("owner_id", F.col("record.owner_id"))
    spelling_counts = records.groupBy("owner_id", "last").count()
    frequency_order = [F.col("last").isNull(), F.desc("count"), "last"]
    canonical_names = (
        top_n_per_group(spelling_counts, ["owner_id"], frequency_order, 2, "rank")
        .groupBy("owner_id")
        .agg(F.min_by("last", "rank").alias("usual"), F.count("*").alias("spellings"))
        .filter(F.col("spellings") > 1)
        .drop("spellings")
    )
    is_different = (
        bounded_edit_distance(F.col("last"), F.col("usual"), MAX_EDITS_SAME_OWNER_ID)
        < 0
    )
    is_different |= extract_designators("last") != extract_designators("usual")
    keep_original = F.col("usual").isNull() | is_different
    return (
        lookup_join(records, canonical_names, ["owner_id"], "left")
        .withColumn(
            "last", F.when(keep_original, F.col("last")).otherwise(F.col("usual"))
        )
        .drop("owner_id", "usual")
    )


def _match_keys() -> Column:
    """Build a record's match keys, each combining its name with a corroborating attribute."""
    # A single word without a first name is more likely a person's incomplete record than a firm.
    is_firm = (F.col("initial") == "") & F.col("last").contains(" ")
    match_attributes = {
        "place": F.concat("spot", F.lit(" "), F.coalesce("street_name", F.lit(""))),
        "id": F.col("record.owner_id").cast("string"),
        "parcel": F.concat_ws("/", "record.swis", "record.parcel_id"),
        "firm": F.when(is_firm, ""),
    }
    # Name parts never contain '|'. A key is null if the last name or its attribute is null.
    optional_parts = F.array_join(
        F.array("initial", "first", "middle", "generation"), "|", ""
    )
    name = F.concat(optional_parts, F.lit("|"), "last")
    return F.array(
        *(
            F.concat(name, F.lit(f"|{kind}|"), value)
            for kind, value in match_attributes.items()
        )
    )


def _entity_id_and_kind(
    first_record: Column, is_person: Column, is_firm: Column
) -> list[Column]:
    kind = F.when(is_person, "person").when(is_firm, "firm").otherwise("unknown")
    entity_id = F.concat_ws("/", *(first_record[name] for name in OWNER_KEY))
    return [entity_id.alias("entity_id"), kind.alias("entity_kind")]


def _build_singleton_entities(records: DataFrame) -> DataFrame:
    """Build the equivalent of `_build_golden_records` for single-record entities."""
    return records.select(
        "record",
        *_entity_id_and_kind(
            F.col("record"), F.col("first").isNotNull(), F.col("last").contains(" ")
        ),
        F.lit(1).cast("long").alias("entity_records"),
        *(F.col(name).alias(f"best_{name}") for name in ("name", *_ADDRESS_COLUMNS)),
    )


def _build_golden_records(records: DataFrame) -> DataFrame:
    """Return the entity id, kind, record count and canonical name and address for each `group`."""
    is_person = F.bool_or(F.col("first").isNotNull())
    is_firm = F.bool_or(F.col("last").contains(" "))
    entities = records.groupBy("group").agg(
        *_entity_id_and_kind(F.min("record"), is_person, is_firm),
        F.count("*").alias("entity_records"),
    )

    def select_canonical(columns: list[str], order: list[Column]) -> DataFrame:
        candidates = records.groupBy("group", *columns).agg(
            F.count("*").alias("uses"), F.max("last_seen").alias("last_seen")
        )
        canonical = keep_first(
            candidates, ["group"], [*(key.desc() for key in order), *columns]
        )
        return canonical.select(
            "group", *(F.col(name).alias(f"best_{name}") for name in columns)
        )

    frequency = F.col("uses")
    year = F.col("last_seen.year")
    last_seen = F.col("last_seen")
    names = select_canonical(
        ["name"], [F.col("name").isNotNull(), frequency, F.length("name")]
    )
    addresses = select_canonical(
        _ADDRESS_COLUMNS,
        [F.concat(*_ADDRESS_COLUMNS).isNotNull(), year, frequency, last_seen],
    )
    return entities.join(names.hint("merge"), "group").join(
        addresses.hint("merge"), "group"
    )
