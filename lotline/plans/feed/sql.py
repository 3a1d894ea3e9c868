"""DuckDB SQL equivalents of the feed jobs."""

from lotline.plans.sql import POINTS

FEATURE_FLATTEN = f"""
SELECT feed_seq, id,
    CASE WHEN json_type(body, '$.OBJECTID') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> '$.OBJECTID' AS BIGINT) END AS objectid,
    mcdname, print_key, st_number, st_name, st_suffix, zipcode,
    body ->> '$.UNIT' AS unit, body ->> '$.SURVEY.NOTE' AS survey_note,
    CASE WHEN json_type(body, '$.SURVEY.TAGS') = 'ARRAY'
        THEN body ->> '$.SURVEY.TAGS[*]' END AS survey_tags,
    geometry.type AS geometry_type, longitude, latitude
FROM ({POINTS})
"""

FEED_SCHEMA_DRIFT = f"""
WITH RECURSIVE fields(feed_seq, field_path, content) AS (
    SELECT feed_seq, CAST(NULL AS VARCHAR), body FROM ({POINTS}) WHERE json_type(body) = 'OBJECT'
    UNION ALL
    SELECT feed_seq, concat_ws('.', field_path, member.key), member.value
    FROM (SELECT * FROM fields WHERE json_type(content) = 'OBJECT'), json_each(content) AS member)
SELECT field_path,
    CASE coalesce(json_type(content), 'NULL') WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null'
        ELSE 'number' END AS json_kind,
    count(DISTINCT feed_seq) AS features, min(feed_seq) AS first_feed_seq
FROM fields WHERE json_type(content) IS DISTINCT FROM 'OBJECT'
GROUP BY ALL
"""

FEED_PAGE_PLAN = f"""
WITH scoped AS (
    SELECT 'all' AS scope, feed_seq, id FROM address_feature
    UNION ALL
    SELECT 'city', feed_seq, id FROM ({POINTS}) WHERE mcdname = 'MAIN CITY'),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY scope ORDER BY feed_seq) - 1 AS earlier,
        count(*) OVER (PARTITION BY scope) AS total_count
    FROM scoped)
SELECT scope, page_size, earlier // page_size AS page_no,
    earlier // page_size * page_size AS page_offset, total_count, count(*) AS row_count,
    arg_min(id, feed_seq) AS first_id, arg_max(id, feed_seq) AS last_id
FROM (SELECT *, unnest([10000, 500]) AS page_size FROM numbered)
GROUP BY ALL
"""

FEED_COUNT_RECONCILE = f"""
SELECT mcdname, count(*) AS expected, CAST(sum(deliveries) AS BIGINT) AS loaded,
    count(*) FILTER (deliveries > 1) AS repeated_ids, count(*) FILTER (texts > 1) AS changed_ids,
    sum(deliveries) = count(*) AS ok
FROM (
    SELECT mcdname, id, count(*) AS deliveries, count(DISTINCT [properties]) AS texts
    FROM ({POINTS}) GROUP BY ALL)
GROUP BY mcdname
"""
