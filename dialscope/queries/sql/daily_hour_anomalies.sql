WITH measured AS (
    SELECT data, hora, count(*) AS total_chamadas, count(answerdt) / count(*) AS taxa_atendimento,
        data AS pool, 8 AS min_rows
    FROM {{enrich_calls}} WHERE data IS NOT NULL GROUP BY data, hora
)
SELECT * EXCLUDE (anomalia_volume, anomalia_taxa_atendimento) FROM {{flagged_rows}}
