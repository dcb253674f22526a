SELECT disposition_desc, count(*) AS total_chamadas,
    round_even(count(*) * 10000 / sum(count(*)) OVER (), 0) / 100 AS perc_total
FROM {{enrich_calls}}
GROUP BY disposition_desc
