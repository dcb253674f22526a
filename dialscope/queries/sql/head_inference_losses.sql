WITH all_values AS {{mailing_readings}},
head AS (
    WITH column_values AS (FROM all_values WHERE row_id IN (SELECT row_id FROM mailing_rows ORDER BY row_id LIMIT 10000))
    SELECT column_name, column_type AS head_type FROM {{column_types}}
),
whole AS (
    WITH column_values AS (FROM all_values)
    SELECT column_name, column_type AS full_type FROM {{column_types}}
)
SELECT column_name, head_type, full_type,
    CASE WHEN head_type = 'INT64' AND bool_or(is_number AND as_integer IS NULL) THEN 'STRING'
        ELSE head_type END AS loaded_type,
    CASE loaded_type WHEN 'STRING' THEN 0 WHEN 'DATETIME' THEN count(text) - count(as_time)
        ELSE count(*) FILTER (NOT is_number) END AS lost_values
FROM all_values JOIN head USING (column_name) JOIN whole USING (column_name)
GROUP BY column_name, head_type, full_type
