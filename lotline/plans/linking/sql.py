"""DuckDB SQL equivalents of the linking jobs."""

from lotline.plans.sql import (
    CURRENT_OWNERS,
    CURRENT_YEAR,
    KEYED_PARCELS,
    PARCEL_STREET,
    POINTS,
    trim_to_null,
    normalize_text,
)

LINKED_POINTS = f"SELECT * FROM ({POINTS}) JOIN ({KEYED_PARCELS}) USING (print_key)"
UNLINKED_POINTS = f"SELECT * FROM ({POINTS}) ANTI JOIN parcel USING (print_key)"

LINK_ADDRESSES = f"""
SELECT feed_seq, id, print_key, swis, parcel_id, property_street, zipcode AS property_zip
FROM ({LINKED_POINTS})
"""

ROLL_BY_PRINT_KEY = f"""
SELECT print_key, swis, parcel_id, coalesce(account_nbr, ' ') AS account_number, prop_class,
    o.owner_id AS powner_id, owner_last_name, strftime(sale_date, '%Y%m%d') AS sale_date,
    strftime(last_edit, '%Y%m%d') AS fmdate
FROM ({KEYED_PARCELS})
LEFT JOIN ({CURRENT_OWNERS}) o USING (swis, parcel_id)
LEFT JOIN (FROM assessment WHERE roll_yr = {CURRENT_YEAR} - 1) USING (swis, parcel_id)
LEFT JOIN (SELECT swis, parcel_id, max(last_modified) AS last_edit FROM track_mgr GROUP BY ALL)
    USING (swis, parcel_id)
"""

POINT_DISPOSITIONS = f"""
SELECT feed_seq, id,
    coalesce(dropped, if(feed_seq = earliest, 'exported', 'repeated_street')) AS disposition,
    if(dropped IS NULL, earliest, NULL) AS kept_feed_seq
FROM (
    SELECT *, min(feed_seq) OVER (PARTITION BY dropped, property_street) AS earliest
    FROM (
        SELECT *, CASE WHEN mcdname IS DISTINCT FROM 'MAIN CITY' THEN 'other_municipality'
            WHEN print_key IS NULL THEN 'no_print_key'
            WHEN swis IS NULL THEN 'no_parcel' END AS dropped
        FROM ({POINTS}) LEFT JOIN ({KEYED_PARCELS}) USING (print_key)))
"""

LINK_COVERAGE = f"""
SELECT swis, count(*) AS parcels, count(*) FILTER (fate = 'no_key') AS no_key,
    count(*) FILTER (fate = 'shadowed') AS shadowed, count(*) FILTER (fate = 'linked') AS linked,
    count(*) FILTER (fate = 'no_point') AS no_point,
    CAST(coalesce(sum(delivered) FILTER (fate = 'linked'), 0) AS BIGINT) AS points,
    linked / parcels AS linked_share
FROM (
    SELECT swis, delivered, CASE WHEN print_key IS NULL THEN 'no_key'
        WHEN row_number() OVER (PARTITION BY print_key ORDER BY swis, parcel_id) > 1 THEN 'shadowed'
        WHEN delivered IS NULL THEN 'no_point' ELSE 'linked' END AS fate
    FROM parcel LEFT JOIN (SELECT print_key, count(*) AS delivered FROM ({POINTS}) GROUP BY ALL)
        USING (print_key))
GROUP BY swis
"""

PRINT_KEY_COLLISIONS = f"""
SELECT p.swis, p.parcel_id, print_key, count(*) OVER same_key AS parcels,
    count(DISTINCT p.swis) OVER same_key AS districts,
    kept.swis AS kept_swis, kept.parcel_id AS kept_parcel_id
FROM parcel p JOIN ({KEYED_PARCELS}) kept USING (print_key)
WINDOW same_key AS (PARTITION BY print_key)
QUALIFY parcels > 1
"""

STREET_COLLISIONS = f"""
SELECT property_street, count(*) AS points, count(DISTINCT print_key) AS print_keys,
    count(DISTINCT zipcode) AS zips, min(feed_seq) AS kept_feed_seq,
    arg_min(print_key, feed_seq) AS kept_print_key
FROM ({LINKED_POINTS}) WHERE mcdname = 'MAIN CITY'
GROUP BY property_street HAVING print_keys > 1 OR zips > 1
"""

ADDRESS_DISAGREEMENTS = " UNION ALL ".join(
    f"""SELECT feed_seq, '{field_name}' AS field_name, swis, parcel_id,
        {normalize_text(point_expr)} AS point_value, {normalize_text(roll_expr)} AS roll_value
    FROM ({LINKED_POINTS}) WHERE point_value <> roll_value"""
    for field_name, point_expr, roll_expr in [
        ("number", "st_number", "loc_st_nbr"),
        ("zip", "zipcode", "loc_zip"),
        (
            "street",
            "concat(st_name, ' ', st_suffix)",
            "concat(loc_st_name, ' ', loc_mail_st_suff)",
        ),
    ]
)

_CLEAN_KEY = rf"""regexp_replace(replace({normalize_text("print_key")}, ' ', ''), '0*([0-9]+)', '\1', 'g')"""

RELINK_BY_CLEAN_KEY = f"""
SELECT feed_seq, id, clean_key, swis, parcel_id, count(*) OVER (PARTITION BY feed_seq) AS candidates
FROM (SELECT *, {_CLEAN_KEY} AS clean_key FROM ({UNLINKED_POINTS}))
JOIN (SELECT *, {_CLEAN_KEY} AS clean_key FROM parcel) USING (clean_key)
QUALIFY row_number() OVER (PARTITION BY feed_seq ORDER BY swis, parcel_id) = 1
"""

# DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to single bytes.
RELINK_BY_SIMILAR_STREET = f"""
WITH pairs AS (
    SELECT feed_seq, id, swis, parcel_id, {normalize_text("st_name")} AS spelt,
        {normalize_text("loc_st_name")} AS street,
        array_to_string(list_distinct(string_split(spelt || street, '')), '') AS letters,
        array_to_string([chr(CAST(code AS INT)) FOR code IN range(1, 128)], '') AS bytes
    FROM ({UNLINKED_POINTS}) JOIN parcel
        ON {normalize_text("zipcode")} = {normalize_text("loc_zip")} AND {normalize_text("st_number")} = {normalize_text("loc_st_nbr")})
SELECT feed_seq, id, swis, parcel_id,
    CAST(levenshtein(translate(spelt, letters, bytes), translate(street, letters, bytes)) AS INT)
        AS edits,
    count(*) OVER (PARTITION BY feed_seq) AS candidates
FROM pairs WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY feed_seq ORDER BY edits, swis, parcel_id) = 1
"""

RELINK_BY_NEAREST_PARCEL = f"""
SELECT feed_seq, id, swis, parcel_id,
    sqrt((east - grid_east) * (east - grid_east) + (north - grid_north) * (north - grid_north))
        AS distance_ft
FROM (
    SELECT *, (longitude + 40) * 300000 AS east, (latitude - 30) * 360000 AS north
    FROM ({UNLINKED_POINTS}) WHERE isfinite(longitude) AND isfinite(latitude))
JOIN parcel ON grid_east BETWEEN east - 101 AND east + 101
    AND grid_north BETWEEN north - 101 AND north + 101
WHERE distance_ft <= 100 AND NOT (grid_east = 0 AND grid_north = 0)
QUALIFY row_number() OVER (PARTITION BY feed_seq ORDER BY distance_ft, swis, parcel_id) = 1
"""

RELINK_PROPOSALS = f"""
SELECT feed_seq, id, swis, parcel_id, agreeing, votes - agreeing AS dissenting
FROM (
    SELECT *, count(*) OVER (PARTITION BY feed_seq, swis, parcel_id) AS agreeing,
        count(*) OVER (PARTITION BY feed_seq) AS votes
    FROM (
        SELECT *, 1 AS precedence FROM ({RELINK_BY_CLEAN_KEY})
        UNION ALL BY NAME SELECT *, 2 AS precedence FROM ({RELINK_BY_SIMILAR_STREET})
        UNION ALL BY NAME SELECT *, 3 AS precedence FROM ({RELINK_BY_NEAREST_PARCEL})))
QUALIFY row_number() OVER (PARTITION BY feed_seq ORDER BY agreeing DESC, precedence) = 1
"""

UNMATCHED_PARCEL_FALLBACK = f"""
SELECT swis, parcel_id, print_key, {PARCEL_STREET} AS property_street,
    {trim_to_null("loc_muni_name")} AS property_city, {trim_to_null("loc_zip")} AS property_zip
FROM parcel ANTI JOIN ({POINTS}) USING (print_key)
"""
