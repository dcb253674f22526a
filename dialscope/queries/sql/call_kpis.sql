SELECT data, hora, resourcegroupdesc, disposition_desc,
    count(*) AS total_chamadas, count(answerdt) AS atendidas, count(*) - count(answerdt) AS nao_atendidas,
    avg(atendida) AS taxa_atendimento,
    sum(sla_30s)::BIGINT AS sla_30_total, sum(sla_15s)::BIGINT AS sla_15_total,
    avg(sla_15s) FILTER (atendida = 1) AS sla_15_rate, avg(sla_30s) FILTER (atendida = 1) AS sla_30_rate,
    sum(ring_time_sec) AS ring_total, count(ring_time_sec) AS qtd_ring,
    sum(talk_time_sec) AS talk_total, count(talk_time_sec) AS qtd_talk,
    avg(ring_time_sec) AS ring_medio, avg(talk_time_sec) AS talk_medio, avg(call_duration_sec) AS duracao_media
FROM {{bronze_calls}}
GROUP BY ALL
