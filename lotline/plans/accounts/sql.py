"""DuckDB reference queries for the account jobs."""

from lotline.plans.sql import POINTS, strip

PRIOR_ROWS = f"""
SELECT * EXCLUDE (digits),
    if(regexp_full_match(digits, '[0-9]{{1,18}}'), try_cast(digits AS BIGINT), NULL)
        AS account_number
FROM (
    SELECT *, {strip("replace(account_id, 'TRN', '')")} AS digits
    FROM export_row WHERE export_file = 'prior')
"""

_FROM_VALID_ROWS = f"FROM ({PRIOR_ROWS}) WHERE county_record_id IS NOT NULL AND account_number IS NOT NULL"

PRIOR_ACCOUNTS = f"""
SELECT * {_FROM_VALID_ROWS} QUALIFY row_seq = max(row_seq) OVER (PARTITION BY county_record_id)
"""

HIGHEST_NUMBER = (
    f"SELECT coalesce(max(account_number), 0) AS highest_number FROM ({PRIOR_ROWS})"
)

ID_REGISTRY = f"""
SELECT county_record_id, row_seq, account_id, account_number FROM ({PRIOR_ACCOUNTS})
"""


def build_stable_ids_sql(points_table: str) -> str:
    """Build the query that returns the account id of every record in `points_table`."""
    return f"""
    SELECT id,
        coalesce(known.account_id, 'TRN' || (({HIGHEST_NUMBER}) + row_number() OVER (
            PARTITION BY known.account_id IS NULL ORDER BY first_delivery))) AS account_id,
        known.account_id IS NULL AS is_new
    FROM (SELECT id, min(feed_seq) AS first_delivery FROM {points_table} GROUP BY id)
    LEFT JOIN ({ID_REGISTRY}) known ON id = county_record_id
    """


ASSIGN_STABLE_IDS = build_stable_ids_sql("address_feature")

REGISTRY_SUCCESSIVE_RUNS = f"""
WITH unknown AS (
    SELECT id, min(feed_seq) FILTER (mcdname = 'MAIN CITY') AS in_city, min(feed_seq) AS in_county
    FROM ({POINTS}) ANTI JOIN ({ID_REGISTRY}) ON id = county_record_id GROUP BY id)
SELECT county_record_id, account_id, 0 AS issued_in FROM ({ID_REGISTRY})
UNION ALL
SELECT id,
    'TRN' || (({HIGHEST_NUMBER}) + row_number() OVER (ORDER BY in_city NULLS LAST, in_county)),
    if(in_city IS NULL, 2, 1)
FROM unknown
"""

REVERSE_ID_REGISTRY = """
SELECT account_id, county_record_id FROM export_row
WHERE export_file = 'prior' AND account_id IS NOT NULL
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY account_id)
"""

REGISTRY_CONFLICTS = f"""
SELECT 'record' AS conflict_kind, county_record_id AS subject,
    count(DISTINCT account_number) AS partners,
    min(account_number) AS lowest_partner, max(account_number) AS highest_partner
{_FROM_VALID_ROWS} GROUP BY county_record_id HAVING partners > 1
UNION ALL
SELECT 'account', account_number, count(DISTINCT county_record_id) AS partners,
    min(county_record_id), max(county_record_id)
{_FROM_VALID_ROWS} GROUP BY account_number HAVING partners > 1
"""

ACCOUNT_IDENTITY_GROUPS = f"""
WITH RECURSIVE ties AS (SELECT DISTINCT county_record_id, account_number {_FROM_VALID_ROWS}),
reach(county_record_id, reached) AS (
    SELECT county_record_id, county_record_id FROM ties
    UNION
    SELECT reach.county_record_id, there.county_record_id
    FROM reach JOIN ties here ON here.county_record_id = reached
    JOIN ties there USING (account_number)),
grouped AS (SELECT county_record_id, min(reached) AS group_id FROM reach GROUP BY ALL)
SELECT county_record_id, group_id, group_records, group_accounts
FROM grouped JOIN (
    SELECT group_id, count(DISTINCT county_record_id) AS group_records,
        count(DISTINCT account_number) AS group_accounts
    FROM grouped JOIN ties USING (county_record_id) GROUP BY group_id) USING (group_id)
"""

PARCEL_ACCOUNT_NUMBERS = """
SELECT swis, parcel_id, coalesce(account_nbr, ' ') AS account_number,
    if(length(account_number) = 12, '', '0') || account_number AS roll_account_number,
    regexp_full_match(roll_account_number, '[0-9]{12}') AS well_formed,
    'TR' || parcel_id AS legacy_account_id,
    count(DISTINCT swis) OVER (PARTITION BY parcel_id) > 1 AS legacy_shared
FROM parcel
"""
