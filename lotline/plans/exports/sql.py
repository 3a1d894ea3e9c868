"""DuckDB SQL equivalents of the export jobs."""

from lotline.plans.accounts.sql import PRIOR_ACCOUNTS, build_stable_ids_sql
from lotline.plans.linking.sql import LINKED_POINTS
from lotline.plans.sql import (
    CURRENT_OWNERS,
    LOCALITY_LINE,
    OWNER_NAME,
    OWNER_STREET,
    trim_to_null,
    strip,
)


def _build_addresses_sql(city_expr: str) -> str:
    return f"""
    WITH kept AS (
        SELECT * FROM (SELECT *, {city_expr} AS property_city FROM ({LINKED_POINTS}))
        WHERE property_city IS NOT NULL
        QUALIFY feed_seq = min(feed_seq) OVER (PARTITION BY property_city, property_street))
    SELECT kept.* EXCLUDE (owner_id), o.* EXCLUDE (swis, parcel_id), account_id, is_new,
        coalesce(account_nbr, ' ') AS account_number,
        concat_ws(chr(10), {OWNER_NAME}, property_street,
            concat_ws(' ', property_city || ', NY', zipcode)) AS property_mailing_address,
        concat_ws(chr(10), {OWNER_NAME}, {OWNER_STREET}, {LOCALITY_LINE}) AS owner_mailing_address
    FROM kept JOIN ({build_stable_ids_sql("kept")}) USING (id)
    LEFT JOIN ({CURRENT_OWNERS}) o USING (swis, parcel_id)
    """


def _build_import_sql(addresses_sql: str) -> str:
    return f"""
    SELECT account_id, CAST(id AS VARCHAR) AS county_record_id, parcel_id, print_key,
        if(length(account_number) = 12, '', '0') || account_number AS roll_account_number,
        owner_last_name, owner_first_name, property_street, property_city, 'NY' AS property_state,
        zipcode AS property_zip, {OWNER_STREET} AS owner_street, {strip("mail_city")} AS owner_city,
        {strip("mail_zip")} AS owner_zip, {strip("own_mail_state")} AS owner_state,
        'PROP' AS account_type
    FROM ({addresses_sql})
    """


CITY_ADDRESSES = _build_addresses_sql("if(mcdname = 'MAIN CITY', 'Main City', NULL)")

PROPERTY_IMPORT = _build_import_sql(CITY_ADDRESSES)

COUNTY_WIDE_IMPORT = _build_import_sql(
    _build_addresses_sql(f"upper({trim_to_null('mcdname')})")
)

MAIL_MERGE = f"""
SELECT id AS county_id, parcel_id, account_id, print_key, account_number,
    property_mailing_address, owner_mailing_address
FROM ({CITY_ADDRESSES})
"""

_DETAIL_COLUMNS = "parcel_id, print_key, owner_last_name, owner_first_name"

_OLD_AND_NEW_RECORDS = f"""
WITH was AS (SELECT county_record_id, account_id, {_DETAIL_COLUMNS} FROM ({PRIOR_ACCOUNTS})),
now AS (
    SELECT id AS county_record_id, account_id, CAST(parcel_id AS VARCHAR) AS {_DETAIL_COLUMNS}
    FROM ({CITY_ADDRESSES}) QUALIFY feed_seq = min(feed_seq) OVER (PARTITION BY id))
"""

IMPORT_DELTA = f"""
{_OLD_AND_NEW_RECORDS}
SELECT county_record_id,
    CASE WHEN was.account_id IS NULL THEN 'added' WHEN now.account_id IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    coalesce(was.account_id, now.account_id) AS account_id,
    was.parcel_id AS old_parcel_id, now.parcel_id AS new_parcel_id,
    was.print_key AS old_print_key, now.print_key AS new_print_key,
    was.owner_last_name AS old_owner_last_name, now.owner_last_name AS new_owner_last_name,
    was.owner_first_name AS old_owner_first_name, now.owner_first_name AS new_owner_first_name
FROM was FULL JOIN now USING (county_record_id)
WHERE change_kind <> 'changed' OR old_parcel_id IS DISTINCT FROM new_parcel_id
    OR old_print_key IS DISTINCT FROM new_print_key
    OR old_owner_last_name IS DISTINCT FROM new_owner_last_name
    OR old_owner_first_name IS DISTINCT FROM new_owner_first_name
"""

ACCOUNT_TABLE_UPSERT = f"""
{_OLD_AND_NEW_RECORDS}
SELECT *, true AS is_active FROM now
UNION ALL
SELECT *, false FROM was ANTI JOIN now USING (county_record_id)
"""

OWNER_LETTER_BUNDLES = f"""
SELECT owner_mailing_address, CAST(earlier // 25 + 1 AS INT) AS sheet_no,
    string_agg(property_street, chr(10) ORDER BY property_street) AS street_list,
    CAST(count(*) AS INT) AS sheet_streets, total_streets
FROM (
    SELECT owner_mailing_address, property_street,
        rank() OVER (PARTITION BY owner_mailing_address ORDER BY property_street) - 1 AS earlier,
        count(*) OVER (PARTITION BY owner_mailing_address) AS total_streets
    FROM ({CITY_ADDRESSES}) WHERE {trim_to_null("owner_mailing_address")} IS NOT NULL)
GROUP BY ALL
"""

REVIEW_SAMPLE = f"""
SELECT swis,
    CAST(row_number() OVER (PARTITION BY swis ORDER BY sha256(property_street)) AS INT)
        AS sample_no,
    count(*) OVER (PARTITION BY swis) AS district_rows,
    property_street, property_mailing_address, owner_mailing_address
FROM ({CITY_ADDRESSES}) QUALIFY sample_no <= 20
"""

OLD_LEFT_JOIN_NEW = """
FROM (FROM export_row WHERE export_file = 'old') was
LEFT JOIN (FROM export_row WHERE export_file = 'new') now
    ON was.parcel_id = CAST(now.parcel_id_old AS VARCHAR)
"""

SNAPSHOT_REFRESH = f"""
SELECT was.parcel_id, was.remarks, now.parcel_id_old, now.parcel_id_new, now.print_key,
    now.owner_last_name, now.owner_first_name
{OLD_LEFT_JOIN_NEW}
QUALIFY row_number() OVER (PARTITION BY was.parcel_id ORDER BY was.row_seq, now.row_seq) = 1
"""

SNAPSHOT_SIDE_BY_SIDE = f"""
SELECT was.row_seq AS row_seq_old1, now.row_seq AS row_seq_new1, was.parcel_id, now.parcel_id_new,
    was.print_key AS print_key_old1, now.print_key AS print_key_new1,
    was.owner_last_name AS owner_last_name_old1, now.owner_last_name AS owner_last_name_new1,
    was.owner_first_name AS owner_first_name_old1, now.owner_first_name AS owner_first_name_new1,
    was.print_key IS DISTINCT FROM now.print_key
        OR was.owner_last_name IS DISTINCT FROM now.owner_last_name
        OR was.owner_first_name IS DISTINCT FROM now.owner_first_name AS differs
{OLD_LEFT_JOIN_NEW}
WHERE now.parcel_id_new IS NOT NULL
"""

PARCEL_RENUMBER_CHAINS = """
WITH RECURSIVE successors AS (
    SELECT parcel_id_old, arg_min(parcel_id_new, row_seq) AS successor FROM export_row
    WHERE export_file = 'new' AND parcel_id_old IS NOT NULL AND parcel_id_new IS NOT NULL
    GROUP BY parcel_id_old),
moves AS (SELECT parcel_id_old AS here, successor FROM successors WHERE successor <> parcel_id_old),
walks(parcel_id_old, here, trail) AS (
    SELECT parcel_id_old, parcel_id_old, [parcel_id_old] FROM successors
    UNION ALL
    SELECT parcel_id_old, successor, list_append(trail, successor)
    FROM walks JOIN moves USING (here) WHERE NOT list_contains(trail, successor))
SELECT parcel_id_old, here AS final_parcel_id, CAST(len(trail) - 1 AS INT) AS hops,
    here IS NULL AS circular
FROM successors LEFT JOIN (FROM walks ANTI JOIN moves USING (here)) USING (parcel_id_old)
"""

EXPORT_HANDOVER = f"""
SELECT account_id AS consumer_account_number, county_record_id, property_street,
    CASE WHEN is_blank THEN 'blank_street'
        WHEN count(*) OVER (PARTITION BY is_blank, number) > 1 THEN 'shared_account'
        ELSE 'delivered' END AS verdict
FROM (
    SELECT *, {trim_to_null("property_street")} IS NULL AS is_blank,
        CAST({strip("replace(account_id, 'TRN', '')")} AS BIGINT) AS number
    FROM ({PROPERTY_IMPORT}))
"""

LEGACY_ACCOUNT_CROSSWALK = f"""
WITH legacy AS (
    SELECT DISTINCT 'TR' || parcel_id AS legacy_account_id,
        if(CAST(try_cast(parcel_id AS BIGINT) AS VARCHAR) = parcel_id,
            try_cast(parcel_id AS BIGINT), NULL) AS number
    FROM export_row WHERE export_file = 'old' AND parcel_id IS NOT NULL),
followed AS (
    SELECT *, if(circular IS NULL, number, final_parcel_id) AS current_parcel_id
    FROM legacy LEFT JOIN ({PARCEL_RENUMBER_CHAINS}) ON number = parcel_id_old)
SELECT legacy_account_id, current_parcel_id, account_id, property_street,
    CASE WHEN number IS NULL THEN 'malformed' WHEN circular THEN 'circular'
        WHEN account_id IS NULL THEN 'not_imported'
        WHEN (SELECT count(*) FROM parcel p WHERE p.parcel_id = current_parcel_id) > 1
            THEN 'ambiguous'
        ELSE 'mapped' END AS status
FROM followed LEFT JOIN ({PROPERTY_IMPORT}) ON parcel_id = current_parcel_id
"""
