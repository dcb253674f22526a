WITH fields AS {{record_readings}},
ranked AS (
    SELECT coluna, text, count(*) AS uses, row_number() OVER (PARTITION BY coluna ORDER BY count(*) DESC, text) AS place
    FROM fields WHERE text IS NOT NULL GROUP BY coluna, text
),
examples AS (
    SELECT coluna, array_to_string(list(substring(text, 1, 30) ORDER BY copy, place)[1:3], ' | ') AS shown
    FROM (SELECT *, unnest(range(least(uses, 3))) AS copy FROM ranked WHERE place <= 3)
    GROUP BY coluna
)
SELECT coluna,
    CASE WHEN bool_and(is_number) THEN 'numeric'
        WHEN count(coalesce(as_time, as_day_first)) * 5 > count(text) * 4 THEN 'datetime'
        ELSE 'string' END AS tipo_detectado,
    count(DISTINCT text) AS valores_unicos,
    count(*) - count(text) AS valores_nulos,
    count(text) AS valores_preenchidos,
    round_even(count(text) * 10000 / count(*), 0) / 100 AS perc_preenchimento,
    coalesce(any_value(shown), '') AS exemplos
FROM fields LEFT JOIN examples USING (coluna)
GROUP BY coluna
