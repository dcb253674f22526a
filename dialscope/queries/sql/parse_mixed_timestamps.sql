WITH times AS (
    SELECT record_id, coluna, coalesce(as_time, as_day_first) AS value, as_day_first
    FROM {{record_readings}} WHERE is_time_field
)
SELECT record_id,
    max(value) FILTER (coluna = 'callstartdt') AS callstartdt,
    max(value) FILTER (coluna = 'detectiondt') AS detectiondt,
    max(value) FILTER (coluna = 'answerdt') AS answerdt,
    max(value) FILTER (coluna = 'wrapenddt') AS wrapenddt,
    max(value) FILTER (coluna = 'callinsertdt') AS callinsertdt,
    max(value) FILTER (coluna = 'callenddt') AS callenddt,
    max(value) FILTER (coluna = 'timephonestartingringing') AS timephonestartingringing,
    count(as_day_first)::INTEGER AS recovered_fields
FROM times
GROUP BY record_id
