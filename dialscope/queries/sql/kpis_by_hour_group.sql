SELECT hora, resourcegroupdesc, count(*) AS total_chamadas, count(answerdt) AS atendidas,
    atendidas / total_chamadas AS taxa_atendimento
FROM {{enrich_calls}}
GROUP BY hora, resourcegroupdesc
