"""DuckDB SQL equivalents of the intermediate steps."""

from lotline.plans.accounts.sql import HIGHEST_NUMBER, ID_REGISTRY
from lotline.plans.exports import imports
from lotline.plans.exports.sql import (
    CITY_ADDRESSES,
    MAIL_MERGE,
    OLD_LEFT_JOIN_NEW,
    PROPERTY_IMPORT,
)
from lotline.plans.roll.sql import (
    LATEST_LEDGER_ENTRIES,
    ROLL_EXTRACT,
    ROLL_EXTRACT_WIDE,
)
from lotline.plans.sql import CURRENT_YEAR, POINTS, select_empty_as_null

EXPECTED_PULL_SIZES = f"""
SELECT *, (features + 9999) // 10000 AS pages
FROM (
    SELECT 'all' AS scope, count(*) AS features FROM address_feature
    UNION ALL
    SELECT 'city', count(*) FROM ({POINTS}) WHERE mcdname = 'MAIN CITY')
"""

FEATURE_PAGE_PLACES = """
SELECT id, feed_seq, earlier // 10000 * 10000 AS page_offset, earlier - page_offset AS place
FROM (SELECT *, row_number() OVER (ORDER BY id, feed_seq) - 1 AS earlier FROM address_feature)
"""

ROLL_YEARS = "SELECT max(roll_yr) AS current_year, current_year - 1 AS final_year FROM assessment"

FINAL_YEAR_ASSESSMENTS = f"SELECT * FROM assessment WHERE roll_yr = {CURRENT_YEAR} - 1"

LATEST_DEED_ENTRIES = LATEST_LEDGER_ENTRIES

ENRICHED_PARCELS = f"""
SELECT * FROM ({ROLL_EXTRACT_WIDE})
QUALIFY fmdate IS NOT DISTINCT FROM max(fmdate) OVER (PARTITION BY swis, parcel_id)
"""

REPEATED_EXTRACT_ROWS = f"""
SELECT swis, parcel_id, powner_id, sale_date, fmdate, copies
FROM (SELECT *, count(*) AS copies FROM ({ROLL_EXTRACT}) GROUP BY ALL) WHERE copies > 1
"""

EXTRACT_LINE_INDEX = f"""
SELECT row_number() OVER (ORDER BY e.swis, e.print_key NULLS FIRST) AS line_no,
    nullif(swis, '') AS swis, nullif(print_key, '') AS print_key
FROM ({ROLL_EXTRACT}) e
"""

STREET_SURVIVORS = f"""
SELECT property_street, feed_seq, id, print_key, swis, parcel_id FROM ({CITY_ADDRESSES})
"""

KNOWN_RECORDS = f"""
SELECT DISTINCT id AS county_record_id, account_id IS NOT NULL AS is_known, account_id
FROM address_feature LEFT JOIN ({ID_REGISTRY}) known ON id = known.county_record_id
"""

HIGHEST_ACCOUNT_NUMBER = HIGHEST_NUMBER

IMPORT_AS_WRITTEN = (
    f"SELECT {select_empty_as_null(imports.IMPORT_SCHEMA)} FROM ({PROPERTY_IMPORT})"
)

MAIL_MERGE_AS_WRITTEN = (
    f"SELECT {select_empty_as_null(imports.MAIL_MERGE_SCHEMA)} FROM ({MAIL_MERGE})"
)

OLD_LINES_WITH_NEW = f"""
SELECT was.parcel_id, was.row_seq AS row_seq_old1, was.file_index AS file_index_old1,
    was.print_key AS print_key_old1, was.owner_last_name AS owner_last_name_old1,
    was.owner_first_name AS owner_first_name_old1, was.remarks,
    now.row_seq AS row_seq_new1, now.file_index AS file_index_new1,
    now.parcel_id_old, now.parcel_id_new, now.print_key AS print_key_new1,
    now.owner_last_name AS owner_last_name_new1, now.owner_first_name AS owner_first_name_new1
{OLD_LEFT_JOIN_NEW}
"""
