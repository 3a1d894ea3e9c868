-- Parcels and assessed value per district in the current and the final roll year.
-- :active is the status to count, 'A' or 'I'. The years do not depend on it.
WITH aged AS (
    SELECT swis, roll_yr, total_av, (SELECT max(roll_yr) FROM assessment) - roll_yr AS age
    FROM assessment
    WHERE active = :active AND roll_yr >= (SELECT max(roll_yr) FROM assessment) - 1
)
SELECT
    swis,
    roll_yr,
    if(age = 0, 'current', 'final') AS year_kind,
    count(*) AS parcels,
    sum(total_av) AS total_av
FROM aged
GROUP BY swis, roll_yr, age
