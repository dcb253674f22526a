SELECT hora, resourcegroupdesc,
    count(*) AS total_chamadas, count(answerdt) AS atendidas, avg(atendida) AS taxa_atendimento,
    avg(sla_15s) FILTER (atendida = 1) AS sla_15_rate, avg(sla_30s) FILTER (atendida = 1) AS sla_30_rate,
    avg(ring_time_sec) AS ring_medio, avg(talk_time_sec) AS talk_medio
FROM {{bronze_calls}}
WHERE isodow(data) <= 5 AND disposition_desc IS DISTINCT FROM 'SEM_DISPOSITION'
GROUP BY ALL
