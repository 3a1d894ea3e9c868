-- The parcels that entered or left the roll in its latest year; the others are not listed.
DECLARE VARIABLE current_year INT;
DECLARE VARIABLE final_year INT;
SET VAR current_year = (SELECT max(roll_yr) FROM assessment);
SET VAR final_year = current_year - 1;

WITH assessed_once AS (
    SELECT swis, parcel_id, max(struct(roll_yr, prop_class, total_av)) AS assessed
    FROM assessment
    WHERE roll_yr IN (current_year, final_year)
    GROUP BY swis, parcel_id
    HAVING min(roll_yr) = max(roll_yr)
)
SELECT
    swis,
    parcel_id,
    if(assessed.roll_yr = current_year, 'added', 'dropped') AS change_kind,
    assessed.roll_yr,
    print_key,
    assessed.prop_class,
    assessed.total_av
FROM assessed_once LEFT JOIN parcel USING (swis, parcel_id);
