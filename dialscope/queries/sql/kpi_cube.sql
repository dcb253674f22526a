SELECT lpad(bin(15 - grouping(data, hora, resourcegroupdesc, disposition_desc)), 4, '0') AS grain,
    data, hora, resourcegroupdesc, disposition_desc,
    count(*) AS total_chamadas, count(answerdt) AS atendidas, avg(atendida) AS taxa_atendimento,
    avg(sla_15s) FILTER (atendida = 1) AS sla_15_rate, avg(sla_30s) FILTER (atendida = 1) AS sla_30_rate,
    avg(ring_time_sec) AS ring_medio, avg(talk_time_sec) AS talk_medio
FROM {{bronze_calls}}
GROUP BY CUBE (data, hora, resourcegroupdesc, disposition_desc)
HAVING count(*) > 0
