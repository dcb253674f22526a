SELECT count(*) AS row_count, count(DISTINCT chave_unica) AS unicos, row_count - unicos AS duplicatas
FROM {{enrich_calls}}
