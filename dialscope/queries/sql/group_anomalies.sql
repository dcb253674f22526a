WITH measured AS (SELECT *, 0 AS pool, 0 AS min_rows FROM {{kpis_by_group}})
FROM {{flagged_rows}}
