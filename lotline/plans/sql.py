"""DuckDB SQL fragments shared by the subpackages' queries."""

from pyspark.sql.types import StructType

from lotline.schemas import TEXT

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"


def strip(value: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({value}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def trim_to_null(value: str) -> str:
    """Return SQL that trims whitespace and converts blank strings to null."""
    return f"nullif({strip(value)}, '')"


def normalize_text(value: str) -> str:
    """Return SQL that uppercases, trims and collapses whitespace, and converts blanks to null."""
    return f"upper(regexp_replace({trim_to_null(value)}, '{_WHITESPACE_PATTERN}+', ' ', 'g'))"


def select_empty_as_null(schema: StructType) -> str:
    """Return a select list that converts empty strings to null."""
    return ", ".join(
        (
            f"nullif({field.name}, '') AS {field.name}"
            if field.dataType == TEXT
            else field.name
        )
        for field in schema
    )


def suffix_repeated(street: str, suffix: str) -> str:
    """Return SQL that checks whether the street name's last word equals its suffix."""
    return f"coalesce(string_split({normalize_text(street)}, ' ')[-1] = upper({strip(suffix)}), false)"


def street_line(
    number: str, pre_dir: str, street: str, suffix: str, post_dir: str
) -> str:
    """Return SQL that concatenates the nonblank street parts without duplicating the suffix."""
    return f"""concat_ws(' ', {trim_to_null(number)}, {trim_to_null(pre_dir)}, {trim_to_null(street)},
        if({suffix_repeated(street, suffix)}, NULL, {trim_to_null(suffix)}), {trim_to_null(post_dir)})"""


OWNER_STREET = street_line(
    "mail_st_nbr", "prefix_dir", "mail_st_rt", "own_mail_st_suff", "post_dir"
)
PARCEL_STREET = street_line(
    "loc_st_nbr", "loc_prefix_dir", "loc_st_name", "loc_mail_st_suff", "loc_post_dir"
)
OWNER_NAME = f"""concat_ws(' ', {trim_to_null("owner_first_name")},
    if({trim_to_null("owner_first_name")} IS NULL, NULL, {trim_to_null("owner_initial_name")}),
    {trim_to_null("owner_last_name")})"""
LOCALITY_LINE = f"""concat_ws(' ', {trim_to_null("mail_city")} || ',', {trim_to_null("own_mail_state")},
    {trim_to_null("mail_zip")}, {trim_to_null("own_unit_name")}, {trim_to_null("own_unit_nbr")})"""

CURRENT_YEAR = "(SELECT max(roll_yr) FROM assessment)"

POINTS = """
SELECT *, concat_ws(' ', st_number, st_name, st_suffix) AS property_street
FROM (
    SELECT feed_seq, id, geometry, properties, body,
        body ->> '$.MCDNAME' AS mcdname, body ->> '$.PRINTKEY' AS print_key,
        body ->> '$.ST_NUMBER' AS st_number, body ->> '$.ST_NAME' AS st_name,
        body ->> '$.SUFFIX' AS st_suffix, body ->> '$.ZIPCODE' AS zipcode,
        geometry.coordinates[1] AS longitude, geometry.coordinates[2] AS latitude
    FROM (SELECT *, try_cast(properties AS JSON) AS body FROM address_feature))
"""

KEYED_PARCELS = """
SELECT * FROM parcel
QUALIFY row_number() OVER (PARTITION BY print_key ORDER BY swis, parcel_id) = 1
"""

OWNER_LINKS = """
SELECT o.*, roll_yr, CAST(sale_date AS DATE) AS sale_date
FROM roll_owner o JOIN parcel_to_owner USING (swis, parcel_id, owner_id)
WHERE ranking_by_roll_yr = 1
"""


def lead_owners(year: str, owner_type: str = "P") -> str:
    """Return a query for each parcel's lowest-ID owner of the given type in `year`."""
    return f"""
    SELECT * FROM ({OWNER_LINKS}) WHERE owner_type = '{owner_type}' AND roll_yr = {year}
    QUALIFY row_number() OVER (
        PARTITION BY swis, parcel_id ORDER BY owner_id, sale_date DESC NULLS LAST) = 1
    """


CURRENT_OWNERS = lead_owners(CURRENT_YEAR)
