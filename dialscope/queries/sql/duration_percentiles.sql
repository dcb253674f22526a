WITH series AS (
    SELECT resourcegroupdesc, measure, count(*) AS n, list(seconds ORDER BY seconds) AS sorted
    FROM {{enrich_calls}} UNPIVOT (seconds FOR measure IN (ring_time_sec, talk_time_sec, call_duration_sec, wrap_time_sec))
    GROUP BY ALL
)
SELECT resourcegroupdesc, measure, n AS value_count, sorted[(50 * n + 99) // 100] AS p50,
    sorted[(90 * n + 99) // 100] AS p90, sorted[(99 * n + 99) // 100] AS p99, sorted[n] AS max_sec
FROM series
