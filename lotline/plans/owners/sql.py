"""DuckDB SQL equivalents of the owner jobs."""

from lotline.plans.sql import (
    CURRENT_OWNERS,
    CURRENT_YEAR,
    LOCALITY_LINE,
    OWNER_NAME,
    OWNER_STREET,
    PARCEL_STREET,
    trim_to_null,
    strip,
    suffix_repeated,
    normalize_text,
)

COMPARABLE_NAME = normalize_text("concat_ws(' ', owner_first_name, owner_last_name)")
ZIP5 = f"substr({normalize_text('mail_zip')}, 1, 5)"

OWNED_PARCELS = f"""
SELECT * FROM (SELECT * EXCLUDE (owner_id) FROM parcel)
JOIN ({CURRENT_OWNERS}) USING (swis, parcel_id)
"""

OWNER_MAILING_BLOCKS = f"""
SELECT swis, parcel_id, owner_id, {OWNER_NAME} AS owner_name,
    {suffix_repeated("mail_st_rt", "own_mail_st_suff")} AS suffix_repeated,
    {OWNER_STREET} AS owner_street, {LOCALITY_LINE} AS locality_line,
    owner_name || chr(10) || owner_street || chr(10) || locality_line AS mailing_block
FROM roll_owner
"""

UNDELIVERABLE_OWNER_MAIL = f"""
SELECT swis, parcel_id, o.owner_id,
    CASE WHEN o.owner_id IS NULL THEN 'no_owner'
        WHEN {trim_to_null("owner_last_name")} IS NULL THEN 'no_name'
        WHEN {trim_to_null("mail_st_rt")} IS NULL
            THEN if({trim_to_null("po_box")} IS NULL, 'no_street', 'po_box_only')
        WHEN {trim_to_null("mail_city")} IS NULL THEN 'no_city'
        WHEN regexp_full_match({strip("own_mail_state")}, '[A-Za-z][A-Za-z]') IS NOT true
            THEN 'bad_state'
        WHEN regexp_full_match({strip("mail_zip")}, '[0-9]{{5}}(-?[0-9]{{4}})?') IS NOT true
            THEN 'bad_zip' END AS reason
FROM parcel LEFT JOIN ({CURRENT_OWNERS}) o USING (swis, parcel_id)
WHERE reason IS NOT NULL
"""

ABSENTEE_OWNERS = f"""
SELECT swis, parcel_id, owner_id,
    if({trim_to_null("mail_st_rt")} IS NULL, NULL, {normalize_text(OWNER_STREET)}) AS mail_street,
    if({trim_to_null("loc_st_name")} IS NULL, NULL, {normalize_text(PARCEL_STREET)}) AS site_street,
    CASE mail_street = site_street WHEN true THEN 'resident' WHEN false THEN 'absentee'
        ELSE 'unknown' END AS occupancy
FROM ({OWNED_PARCELS})
"""

TOP_OWNER_PORTFOLIOS = f"""
SELECT swis,
    CAST(row_number() OVER (PARTITION BY swis ORDER BY parcels DESC, total_av DESC, owner_name)
        AS INT) AS owner_rank,
    owner_name, parcels, total_av
FROM (
    SELECT swis, {COMPARABLE_NAME} AS owner_name, count(*) AS parcels,
        CAST(coalesce(sum(total_av), 0) AS BIGINT) AS total_av
    FROM ({OWNED_PARCELS})
    LEFT JOIN (FROM assessment WHERE roll_yr = {CURRENT_YEAR} - 1) USING (swis, parcel_id)
    GROUP BY ALL)
WHERE owner_name IS NOT NULL QUALIFY owner_rank <= 10
"""

LANDLORD_NETWORKS = f"""
WITH RECURSIVE owned AS (
    SELECT swis, parcel_id, row_number() OVER (ORDER BY swis, parcel_id) AS place,
        if({trim_to_null("owner_last_name")} IS NULL, NULL, {COMPARABLE_NAME}) AS name,
        {normalize_text("mail_st_nbr")} || chr(9) || {normalize_text("mail_st_rt")} || chr(9) || {ZIP5} AS address
    FROM ({OWNED_PARCELS})),
ties AS (
    SELECT place, min(place) OVER (PARTITION BY shared) AS other
    FROM (SELECT place, unnest([name, address]) AS shared FROM owned) WHERE shared IS NOT NULL),
reach(place, origin) AS (
    SELECT place, place FROM owned ANTI JOIN (FROM ties WHERE other < place) USING (place)
    UNION
    SELECT other, origin FROM reach
    JOIN (FROM ties UNION SELECT other, place FROM ties) USING (place) WHERE origin < other)
SELECT owned.swis, owned.parcel_id, head.swis AS network_swis, head.parcel_id AS network_parcel_id,
    count(*) OVER (PARTITION BY origin) AS network_size
FROM owned JOIN (SELECT place, min(origin) AS origin FROM reach GROUP BY place) USING (place)
JOIN owned head ON head.place = origin
"""

SIMILAR_OWNER_PAIRS = f"""
WITH pieces AS (
    SELECT zip5, name, len(pieces) AS size, unnest(pieces) AS piece
    FROM (
        SELECT *, list_distinct([substr(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS pieces
        FROM (SELECT DISTINCT {ZIP5} AS zip5, {COMPARABLE_NAME} AS name FROM roll_owner)))
SELECT zip5, a.name AS name_a, b.name AS name_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM pieces a JOIN pieces b USING (zip5, piece) WHERE a.name < b.name
GROUP BY zip5, a.name, b.name, a.size, b.size HAVING similarity >= 0.7
"""
