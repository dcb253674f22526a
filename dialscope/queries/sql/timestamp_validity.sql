SELECT coluna, count(as_time) AS validos, count(*) - validos AS nulos, count(text) - validos AS unreadable
FROM {{record_readings}}
WHERE is_time_field
GROUP BY coluna
