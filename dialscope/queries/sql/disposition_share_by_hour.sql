SELECT hora, disposition_desc, count(*) AS total_chamadas,
    CASE WHEN hora IS NOT NULL THEN sum(count(*)) OVER (PARTITION BY hora) END::BIGINT AS total_hora,
    round_even(count(*) * 10000 / total_hora, 0) / 100 AS perc_na_hora
FROM {{enrich_calls}}
GROUP BY hora, disposition_desc
