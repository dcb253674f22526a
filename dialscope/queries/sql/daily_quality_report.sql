WITH totals AS (
    SELECT data AS pool, count(*) AS size, size AS total_registros, size - count(callid) AS callid_nulo,
        size - count(callstartdt) AS callstartdt_nulo, size - count(wrap_time_sec) AS wrap_time_nulo,
        size - count(DISTINCT chave_unica) AS duplicatas_chave_unica
    FROM {{enrich_calls}} GROUP BY data
),
checks AS {{quality_checks}}
SELECT today.* RENAME (pool AS data), yesterday.severidade AS previous_severity
FROM checks today LEFT JOIN checks yesterday ON yesterday.metrica = today.metrica AND yesterday.pool = today.pool - 1
