WITH measured AS (SELECT *, 0 AS pool, 8 AS min_rows FROM {{kpis_by_hour}})
FROM {{flagged_rows}}
