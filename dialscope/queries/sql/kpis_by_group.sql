SELECT resourcegroupdesc, count(*) AS total_chamadas, count(answerdt) AS atendidas,
    sum(sla_15s)::BIGINT AS sla_15, sum(sla_30s)::BIGINT AS sla_30,
    avg(ring_time_sec) AS ring_medio, avg(talk_time_sec) AS talk_medio, atendidas / total_chamadas AS taxa_atendimento,
    sla_15 / nullif(atendidas, 0) AS sla15_rate, sla_30 / nullif(atendidas, 0) AS sla30_rate
FROM {{enrich_calls}}
GROUP BY resourcegroupdesc
