SELECT count(*) AS total_chamadas, count(DISTINCT chave_unica) AS unicos,
    count(answerdt) AS atendidas, total_chamadas - atendidas AS nao_atendidas,
    100 * unicos / nullif(total_chamadas, 0) AS perc_unicos,
    100 * avg(atendida) AS perc_atendidas, 100 * avg(1 - atendida) AS perc_nao_atendidas,
    (sum(sla_15s) FILTER (atendida = 1))::BIGINT AS sla_15, (sum(sla_30s) FILTER (atendida = 1))::BIGINT AS sla_30,
    100 * sla_15 / atendidas AS perc_sla_15, 100 * sla_30 / atendidas AS perc_sla_30,
    avg(ring_time_sec) AS ring_medio, avg(talk_time_sec) AS talk_medio,
    CASE WHEN atendidas > 0 THEN avg(wrap_time_sec) END AS wrap_medio
FROM {{enrich_calls}}
