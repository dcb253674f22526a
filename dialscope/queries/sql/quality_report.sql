WITH totals AS (
    SELECT 0 AS pool, count(*) AS size, size AS total_registros, size - count(callid) AS callid_nulo,
        size - count(callstartdt) AS callstartdt_nulo, size - count(wrap_time_sec) AS wrap_time_nulo,
        size - count(DISTINCT chave_unica) AS duplicatas_chave_unica
    FROM {{enrich_calls}}
)
SELECT * EXCLUDE (pool) FROM {{quality_checks}}
