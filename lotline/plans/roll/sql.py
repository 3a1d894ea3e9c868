"""DuckDB SQL equivalents of the roll jobs."""

from lotline.plans.roll.extract import EXTRACT_SCHEMA, WIDE_EXTRACT_SCHEMA
from lotline.plans.sql import (
    CURRENT_OWNERS,
    CURRENT_YEAR,
    OWNER_LINKS,
    select_empty_as_null,
    lead_owners,
    trim_to_null,
    strip,
)
from lotline.schemas import ROLL_OWNER, ROLL_TABLES, TABLES

_PRIMARY_LINKS = (
    f"FROM ({OWNER_LINKS}) WHERE owner_type = 'P' AND roll_yr = {CURRENT_YEAR}"
)

PRIMARY_OWNERS = f"""
SELECT DISTINCT swis, parcel_id, owner_id AS powner_id, sale_date,
    owner_first_name, owner_initial_name, owner_last_name
{_PRIMARY_LINKS}
"""

ADDITIONAL_OWNERS = f"""
SELECT swis, parcel_id, owner_id AS pa_owner_id, owner_first_name AS pa_owner_first_name,
    owner_initial_name AS pa_owner_init_name, owner_last_name AS pa_owner_last_name,
    owner_name_suffix AS pa_owner_name_suffix
FROM ({lead_owners(CURRENT_YEAR, "A")})
"""

OWNERSHIP_CHANGES = f"""
SELECT swis, parcel_id,
    CASE WHEN was.owner_id IS NULL THEN 'gained' WHEN now.owner_id IS NULL THEN 'lost'
        ELSE 'changed' END AS change_kind,
    was.owner_id AS old_owner_id, now.owner_id AS new_owner_id,
    was.owner_last_name AS old_last_name, now.owner_last_name AS new_last_name, now.sale_date
FROM parcel
LEFT JOIN ({lead_owners(f"{CURRENT_YEAR} - 1")}) was USING (swis, parcel_id)
LEFT JOIN ({CURRENT_OWNERS}) now USING (swis, parcel_id)
WHERE was.owner_id IS DISTINCT FROM now.owner_id
"""

OWNERSHIP_HISTORY = f"""
SELECT swis, parcel_id, owner_id, min(roll_yr) AS from_yr, max(roll_yr) AS to_yr,
    max(roll_yr) = {CURRENT_YEAR} AS is_current, min(sale_date) AS sale_date
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY swis, parcel_id, owner_id ORDER BY roll_yr) AS nth
    FROM ({OWNER_LINKS}) WHERE owner_type = 'P' AND roll_yr <= {CURRENT_YEAR})
GROUP BY swis, parcel_id, owner_id, roll_yr - nth
"""

LEDGER_ENTRIES = """
SELECT swis, parcel_id, counter, pcl_book AS book, pcl_page AS page, 'historical' AS ledger
FROM historical
UNION ALL
SELECT swis, parcel_id, counter, book, page, 'deed_ref' FROM deed_ref
"""

LATEST_LEDGER_ENTRIES = f"""
SELECT * FROM ({LEDGER_ENTRIES})
QUALIFY counter = max(counter) OVER (PARTITION BY ledger, swis, parcel_id)
"""

_LATEST_FILED = f"FROM ({LATEST_LEDGER_ENTRIES}) WHERE replace(book, ' ', '') <> ''"

LATEST_DEEDS = f"SELECT DISTINCT swis, parcel_id, book, page {_LATEST_FILED}"

DEED_DISAGREEMENTS = f"""
WITH deeds AS (
    SELECT swis, parcel_id, book, page,
        if(count(DISTINCT ledger) = 2, 'both', min(ledger)) AS found_in
    {_LATEST_FILED} GROUP BY ALL)
SELECT * FROM deeds
SEMI JOIN (SELECT swis, parcel_id {_LATEST_FILED} GROUP BY ALL HAVING count(DISTINCT ledger) = 2)
    USING (swis, parcel_id)
SEMI JOIN (FROM deeds WHERE found_in <> 'both') USING (swis, parcel_id)
"""

ROLL_EXTRACT_WIDE = f"""
SELECT DISTINCT {", ".join(WIDE_EXTRACT_SCHEMA.names)}
FROM (
    SELECT p.* EXCLUDE (owner_id, parcel_create_date), '' AS loc_zip4,
        coalesce(account_nbr, ' ') AS account_number,
        strftime(parcel_create_date, '%Y%m%d') AS parcel_create_date,
        a.* EXCLUDE (swis, parcel_id), strftime(last_modified, '%Y%m%d') AS fmdate,
        o.* EXCLUDE (swis, parcel_id, roll_yr, sale_date), o.owner_id AS powner_id,
        strftime(o.sale_date, '%Y%m%d') AS sale_date,
        if(pa_owner_id IS NULL, ' ', 'A') AS owner_typ, coalesce(pa_owner_id, 0) AS pa_owner_id,
        coalesce(pa_owner_first_name, ' ') AS pa_owner_first_name,
        coalesce(pa_owner_init_name, ' ') AS pa_owner_init_name,
        coalesce(pa_owner_last_name, ' ') AS pa_owner_last_name,
        coalesce(pa_owner_name_suffix, ' ') AS pa_owner_name_suffix,
        coalesce(front, 0) AS front, coalesce(depth, 0) AS depth, coalesce(acres, 0) AS acres,
        book, page, coalesce(bldg_style, ' ') AS bldg_style,
        coalesce(nbr_bedrooms, 0) AS nbr_bedrooms, coalesce(sewer_type, ' ') AS sewer_type,
        coalesce(water_supply, ' ') AS water_supply, coalesce(own_code, ' ') AS pr_own_code,
        coalesce(sch_code, ' ') AS pr_sch_code, coalesce(roll_section, ' ') AS pr_roll_section,
        coalesce(land_av, 0) AS pr_land_av, coalesce(total_av, 0) AS pr_total_av,
        coalesce(prop_class, ' ') AS pr_prop_class
    FROM parcel p
    LEFT JOIN (FROM assessment WHERE roll_yr = {CURRENT_YEAR} - 1) a USING (swis, parcel_id)
    LEFT JOIN ({_PRIMARY_LINKS}) o USING (swis, parcel_id)
    LEFT JOIN ({ADDITIONAL_OWNERS}) USING (swis, parcel_id)
    LEFT JOIN ({LATEST_DEEDS}) USING (swis, parcel_id)
    LEFT JOIN (FROM land WHERE roll_yr = {CURRENT_YEAR} AND site_nbr = 0) USING (swis, parcel_id)
    LEFT JOIN (FROM site WHERE roll_yr = {CURRENT_YEAR} AND site_nbr = 1) USING (swis, parcel_id)
    LEFT JOIN (FROM res_bldg WHERE roll_yr = {CURRENT_YEAR} AND site_nbr = 1)
        USING (swis, parcel_id)
    LEFT JOIN track_mgr USING (swis, parcel_id))
"""

ROLL_EXTRACT = f"SELECT {', '.join(EXTRACT_SCHEMA.names)} FROM ({ROLL_EXTRACT_WIDE})"

ROLL_STREET_LOOKUP = f"SELECT * FROM ({ROLL_EXTRACT}) WHERE loc_st_name = 'Velmora'"

EXTRACT_FANOUT_CAUSES = f"""
SELECT swis, parcel_id, count(DISTINCT [fmdate]) AS edit_dates,
    count(DISTINCT (powner_id, sale_date)) AS owner_rows, count(DISTINCT (book, page)) AS deed_rows,
    count(DISTINCT (front, depth, acres)) AS land_rows,
    count(DISTINCT (sewer_type, water_supply)) AS site_rows,
    count(DISTINCT (bldg_style, nbr_bedrooms)) AS building_rows, count(*) AS extract_rows
FROM ({ROLL_EXTRACT_WIDE}) GROUP BY ALL HAVING count(*) > 1
"""

CSV_CACHE_ROUND_TRIP = f"SELECT {select_empty_as_null(ROLL_OWNER)} FROM roll_owner"

NAMED_QUERY_RUN = f"""
SELECT swis, roll_yr, if(roll_yr = {CURRENT_YEAR}, 'current', 'final') AS year_kind,
    count(*) AS parcels, CAST(sum(total_av) AS BIGINT) AS total_av
FROM assessment WHERE active = 'A' AND {CURRENT_YEAR} - roll_yr IN (0, 1)
GROUP BY swis, roll_yr
"""

SAVED_SCRIPT_RUN = f"""
SELECT swis, parcel_id, if(roll_yr = {CURRENT_YEAR}, 'added', 'dropped') AS change_kind, roll_yr,
    print_key, prop_class, total_av
FROM assessment LEFT JOIN parcel USING (swis, parcel_id) WHERE {CURRENT_YEAR} - roll_yr IN (0, 1)
QUALIFY count(*) OVER (PARTITION BY swis, parcel_id) = 1
"""

_TOTALS = """count(*) AS parcels, count(total_av) AS valued_parcels,
    CAST(sum(land_av) AS BIGINT) AS land_av, CAST(sum(total_av) AS BIGINT) AS total_av
    FROM assessment"""

ROLL_TOTALS = f"""
SELECT 'class' AS grain, roll_yr, swis, prop_class, {_TOTALS} GROUP BY roll_yr, swis, prop_class
UNION ALL SELECT 'district', roll_yr, swis, NULL, {_TOTALS} GROUP BY roll_yr, swis
UNION ALL SELECT 'year', roll_yr, NULL, NULL, {_TOTALS} GROUP BY roll_yr
"""

ASSESSMENT_CHANGES = """
SELECT swis, parcel_id, now.roll_yr, was.total_av AS old_total_av, now.total_av AS new_total_av,
    now.total_av - was.total_av AS av_change, now.total_av / nullif(was.total_av, 0) AS av_ratio,
    was.prop_class AS old_prop_class, now.prop_class AS new_prop_class
FROM assessment now JOIN assessment was USING (swis, parcel_id)
WHERE was.roll_yr = now.roll_yr - 1 AND (
    was.total_av IS DISTINCT FROM now.total_av OR was.prop_class IS DISTINCT FROM now.prop_class)
"""

TABLE_SHAPES = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
        (SELECT CAST(count(*) AS INT) FROM (DESCRIBE {name})) AS column_count FROM {name}"""
    for name in TABLES
)

_NO_OWNER = """NOT EXISTS (FROM roll_owner o
    WHERE o.swis = t.swis AND o.parcel_id = t.parcel_id AND o.owner_id = t.owner_id)"""

ROLL_INTEGRITY_CHECK = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
        count(*) FILTER (
            NOT EXISTS (FROM parcel p WHERE p.swis = t.swis AND p.parcel_id = t.parcel_id)
            OR {_NO_OWNER if name == "parcel_to_owner" else "false"}) AS orphan_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows,
        (SELECT count(*) FROM parcel ANTI JOIN {name} USING (swis, parcel_id)) AS parcels_without
    FROM {name} t""" for name in ROLL_TABLES if name != "parcel"
)

OWNER_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows,
        count(*) FILTER ({strip(name)} = '') AS blank_rows,
        count(*) FILTER ({trim_to_null(name)} <> {name}) AS padded_rows,
        count(*) FILTER ({strip(name)} = 'nan') AS nan_rows,
        count(DISTINCT {trim_to_null(name)}) AS distinct_values,
        CAST(max(length({name})) AS INT) AS max_length
    FROM roll_owner""" for name in ROLL_OWNER.names[3:]
)
