WITH RECURSIVE passes AS (
    SELECT resourcegroupdesc, hora, data, count(*) AS calls, 0 AS pass, false AS removed, true AS goes_on
    FROM {{enrich_calls}} WHERE data IS NOT NULL GROUP BY resourcegroupdesc, hora, data
    UNION ALL
    SELECT *, bool_or(removed) OVER (PARTITION BY resourcegroupdesc, hora)
    FROM (
        SELECT resourcegroupdesc, hora, data, calls, pass + 1,
            n >= 8 AND 4 * (n * calls - total) * (n * calls - total) > 25 * (n * squares - total * total) AS removed
        FROM (
            SELECT *, count(*) OVER series AS n, sum(calls) OVER series AS total, sum(calls * calls) OVER series AS squares
            FROM passes WHERE goes_on AND NOT removed
            WINDOW series AS (PARTITION BY resourcegroupdesc, hora)
        )
    )
),
days AS (
    SELECT resourcegroupdesc, hora, data, calls, max(pass) FILTER (removed) AS removed_in_round FROM passes GROUP BY ALL
)
SELECT *, avg(calls) FILTER (removed_in_round IS NULL) OVER (PARTITION BY resourcegroupdesc, hora) AS baseline_calls
FROM days
