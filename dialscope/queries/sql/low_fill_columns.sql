SELECT file_name, coluna, count(*) AS row_count, count(text) AS filled_count,
    100 * count(text) / count(*) AS fill_percent,
    100 * sum(count(text)) OVER field / sum(count(*)) OVER field AS overall_percent
FROM {{record_readings}}
GROUP BY file_name, coluna
WINDOW field AS (PARTITION BY coluna)
QUALIFY fill_percent < 50
