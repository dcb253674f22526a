-- Scores and flags for the relation `measured`, among the rows of each `pool` that has `min_rows` of them.
SELECT * EXCLUDE (pool, min_rows, enough),
    enough AND abs(z_volume) >= 1.5 AS anomalia_volume,
    enough AND z_taxa_atendimento <= -2 AS anomalia_taxa_atendimento,
    anomalia_volume OR anomalia_taxa_atendimento AS flag_anomalia,
    concat_ws(' ', CASE WHEN anomalia_volume THEN 'VOLUME_FORA_PADRAO;' END,
        CASE WHEN anomalia_taxa_atendimento THEN 'TAXA_ATENDIMENTO_BAIXA;' END) AS motivo_anomalia
FROM (
    SELECT *, count(*) OVER pool >= min_rows AS enough,
        CASE WHEN count(DISTINCT total_chamadas) OVER pool = 1 THEN 0
            ELSE (total_chamadas - avg(total_chamadas) OVER pool) / stddev_pop(total_chamadas) OVER pool END AS z_volume,
        CASE WHEN count(DISTINCT taxa_atendimento) OVER pool = 1 THEN 0
            ELSE (taxa_atendimento - avg(taxa_atendimento) OVER pool) / stddev_pop(taxa_atendimento) OVER pool
            END AS z_taxa_atendimento
    FROM measured
    WINDOW pool AS (PARTITION BY pool)
)
