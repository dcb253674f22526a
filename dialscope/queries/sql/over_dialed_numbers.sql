WITH loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY dialednum ORDER BY epoch_us(callstartdt) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
    ) AS load
    FROM (SELECT DISTINCT dialednum, callstartdt FROM cdr_calls WHERE dialednum IS NOT NULL AND callstartdt IS NOT NULL)
)
SELECT dialednum, count(*) AS dials, count(*) FILTER (load > 6) AS excess_dials, max(load) AS peak_load,
    first(callstartdt ORDER BY load DESC, callstartdt) AS peak_at
FROM loads
GROUP BY dialednum
HAVING peak_load > 6
