WITH hours AS (
    SELECT data, hora, count(*) AS calls, count(answerdt) / count(*) AS rate
    FROM {{enrich_calls}} WHERE data IS NOT NULL GROUP BY data, hora
)
SELECT h.data, h.hora, h.calls, h.rate AS answer_rate, count(b.rate) AS baseline_days, avg(b.rate) AS baseline_rate,
    CASE WHEN h.calls < 30 OR baseline_days < 5 THEN NULL WHEN count(DISTINCT b.rate) = 1 THEN 0
        ELSE (h.rate - baseline_rate) / stddev_pop(b.rate) END AS z_rate,
    coalesce(z_rate <= -2, false) AS is_anomaly
FROM hours h LEFT JOIN hours b ON b.hora = h.hora AND b.calls >= 30 AND h.data - b.data BETWEEN 1 AND 14
GROUP BY h.data, h.hora, h.calls, h.rate
