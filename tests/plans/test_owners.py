"""Tests for landlord networks, entity resolution and address standardization on synthetic data."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest import mock

import pytest
from lotline.plans.linking.sql import LINK_ADDRESSES
from lotline.plans.owners import duplicates, landlord_networks, owner_entity_resolution
from lotline.plans.owners.sql import OWNED_PARCELS
from lotline.schemas import OWNER_KEY
from tests.counties import read_county, write_county
from tests.support import to_multiset, compute_connected_components, run_sql


def normalize_text(text):
    return " ".join((text or "").split()).upper()


@pytest.mark.parametrize("county", ["odd_county", "medium_county"])
def test_landlord_networks_match_brute_force(spark, request, county):
    data_dir = request.getfixturevalue(county)
    memberships = []
    for row in run_sql(data_dir, OWNED_PARCELS).to_pylist():
        parcel, last_name = (row["swis"], row["parcel_id"]), normalize_text(
            row["owner_last_name"]
        )
        name = normalize_text(f"{normalize_text(row['owner_first_name'])} {last_name}")
        address = (
            normalize_text(row["mail_st_nbr"]),
            normalize_text(row["mail_st_rt"]),
            normalize_text(row["mail_zip"])[:5],
        )
        memberships.append((parcel, name if last_name else None))
        memberships.append((parcel, address if all(address) else None))
    networks = compute_connected_components(memberships)
    network_sizes = Counter(networks.values())
    assert to_multiset(landlord_networks(spark, data_dir)) == to_multiset(
        (*parcel, *network, network_sizes[network])
        for parcel, network in networks.items()
    )


# Fields: ground-truth entity, first name, initial, last name, street, owner ID, last roll year.
OWNERS = [
    ("ada", "Adaline", "Q", "Brindle", "12 Elm St", 1, 2021),
    ("ada", "ADALINE ", None, "Brindle", "12 elm street", 2, 2021),
    ("ada", "A.", None, "Brindle", "12 Elm St.", 3, 2021),
    ("ada", "Adaline", "Q", "Brindl", "12 Elm St", 4, 2020),
    ("ada", "Adaline", "Q", "Brindle", "7 Oak Avenue", 1, 2024),
    ("her husband", "Joren", None, "Brindle", "12 Elm St", 5, 2024),
    ("her namesake", "Adaline", "Q", "Brindle", "90 Mill Rd", 6, 2024),
    ("twin", "Briven", None, "Kolmar", "3 Ash Ln", 7, 2024),
    ("other twin", "Biven", None, "Kolmar", "3 Ash Ln", 8, 2024),
    ("either twin", "B", None, "Kolmar", "3 Ash Ln", 9, 2024),
    ("firm", None, None, "Talbehope & Sons, Inc.", "1 Dock St", 10, 2022),
    ("firm", " ", None, "Talbehope & Sons, Inc.", "1 Dock St", 11, 2022),
    ("firm", None, None, "Talbhope and Sons Inc", "1 Dock St", 12, 2022),
    ("firm", None, "X", "TALBEHOPE AND SONS INC", "500 Quay Road", 13, 2024),
    ("firm", None, None, "Tablehope & Sons Inc", "1 Dock St", 17, 2022),
    ("firm", None, None, None, "1 Dock St", 13, 2022),
    (
        "firm with a reused id",
        None,
        None,
        "Quillmere Savings Society",
        "2 Bank St",
        10,
        2024,
    ),
    ("firm", None, None, "Talbehope & Sons, Inc.", "1 Dock St", 10, 2022),
    ("firm next door", None, None, "Fovavek Realty Corp", "1 Dock St", 14, 2024),
    ("nameless", None, None, None, "1 Dock St", 15, None),
    ("also nameless", None, None, " ", "1 Dock St", 16, None),
    ("one building's firm", None, None, "12 Elm Street LLC", "8 Law Rd", 20, 2024),
    ("the next building's firm", None, None, "14 Elm Street LLC", "8 Law Rd", 21, 2024),
    ("first fund", None, None, "Harbor Fund I LP", "8 Law Rd", 22, 2024),
    ("second fund", None, None, "Harbor Fund II LP", "8 Law Rd", 22, 2024),
    ("one smith", "John", None, "Smith", "12 Elm St", 23, 2024),
    ("another smith", "John", None, "Smith", "12 Quarry Rd", 24, 2024),
    ("another smith", "John", None, "Smith", "12 Quary Rd", 25, 2024),
]


def test_owner_records_resolve_to_expected_entities(spark, tmp_path):
    owners, links = [], []
    for parcel_id, (_, first, initial, last, street, owner_id, year) in enumerate(
        OWNERS
    ):
        key = {"swis": "1", "parcel_id": parcel_id, "owner_id": owner_id}
        name = {
            "owner_first_name": first,
            "owner_initial_name": initial,
            "owner_last_name": last,
        }
        locality = {"mail_city": "Troy", "own_mail_state": "NY", "mail_zip": "00101"}
        owners.append(key | name | locality | {"mail_st_rt": street})
        links += [key | {"roll_yr": year}] if year else []
    county = write_county(tmp_path, roll_owner=owners, parcel_to_owner=links)

    entities = defaultdict(set)
    for row in owner_entity_resolution(spark, county).collect():
        entities[OWNERS[row.parcel_id][0]].add(row[3:8])
    assert all(len(matches) == 1 for matches in entities.values())
    assert len(set.union(*entities.values())) == len(entities)
    assert entities["ada"] == {("1/0/1", "person", 5, "Adaline Q Brindle", "7 OAK AVE")}
    assert entities["firm"] == {
        ("1/10/10", "firm", 7, "Talbehope & Sons, Inc.", "500 QUAY RD")
    }


def add_typo(rng, word):
    pos = rng.randrange(1, len(word) - 1)
    replacements = ["", word[pos] * 2, "x"]
    transposed = word[:pos] + word[pos + 1] + word[pos] + word[pos + 2 :]
    return rng.choice(
        [
            *(
                word[:pos] + replacement + word[pos + 1 :]
                for replacement in replacements
            ),
            transposed,
        ]
    )


def test_injected_duplicates_are_matched_with_high_precision_and_recall(
    spark, medium_county, tmp_path
):
    rng = random.Random(11)
    tables = read_county(medium_county)
    people = [
        owner
        for owner in tables["roll_owner"]
        if len(normalize_text(owner["owner_first_name"])) > 3
        and len(normalize_text(owner["owner_last_name"])) > 5
    ]
    injected_pairs = set()
    for index, owner in enumerate(rng.sample(people, 400), 1):
        first, last = (
            normalize_text(owner[f"owner_{part}_name"]) for part in ("first", "last")
        )
        perturbation = rng.choice(
            [
                {"owner_id": -index, "owner_last_name": add_typo(rng, last)},
                {"owner_id": -index, "owner_first_name": f"{first[0]}."},
                {"owner_id": -index, "owner_initial_name": None},
                {
                    "mail_st_nbr": "1",
                    "mail_zip": "99999",
                    "owner_last_name": add_typo(rng, last),
                },
            ]
        )
        duplicate = owner | {"parcel_id": -index} | perturbation
        tables["roll_owner"].append(duplicate)
        injected_pairs.add(
            frozenset(
                tuple(row[name] for name in OWNER_KEY) for row in (owner, duplicate)
            )
        )

    entities = defaultdict(list)
    resolved_df = owner_entity_resolution(spark, write_county(tmp_path, **tables))
    for row in resolved_df.filter("entity_kind = 'person'").collect():
        entities[row.entity_id].append(row[:3])
    matched_pairs = {
        frozenset(pair) for keys in entities.values() for pair in combinations(keys, 2)
    }
    assert len(matched_pairs & injected_pairs) >= 0.9 * len(injected_pairs)
    assert len(matched_pairs & injected_pairs) >= 0.95 * len(matched_pairs)


def test_resolution_preserves_each_edge_case_record_exactly_once(spark, odd_county):
    resolved_rows = owner_entity_resolution(spark, odd_county).collect()
    expected_keys = run_sql(
        odd_county, "SELECT swis, parcel_id, owner_id FROM roll_owner"
    )
    assert to_multiset(row[:3] for row in resolved_rows) == to_multiset(expected_keys)
    entity_sizes = Counter(row.entity_id for row in resolved_rows)
    assert all(
        row.entity_records == entity_sizes[row.entity_id] for row in resolved_rows
    )


def test_name_correction_skips_households_without_typos(spark, tmp_path):
    households = [[("Margaret", "Holloway"), ("Margaret", "Hollwoay")]]
    households += [[("Margaret", "Holloway"), ("Theodore", "Holloway")]] * 30
    owners = [
        {
            "swis": "1",
            "parcel_id": household_id,
            "owner_id": 2 * household_id + member_index,
        }
        | {"owner_first_name": first, "owner_last_name": last}
        | {
            "mail_zip": "00101",
            "mail_st_nbr": str(household_id + 1),
            "mail_st_rt": "Elm St",
        }
        for household_id, names in enumerate(households)
        for member_index, (first, last) in enumerate(names)
    ]
    county = write_county(tmp_path, roll_owner=owners)
    repair_fn = duplicates._repair_at_each_place
    with mock.patch.object(
        duplicates, "_repair_at_each_place", wraps=repair_fn
    ) as repair_spy:
        resolved_rows = owner_entity_resolution(spark, county).collect()
    assert repair_spy.call_args.args[0].count() == 2
    assert Counter(row.entity_records for row in resolved_rows) == {2: 2, 1: 60}
