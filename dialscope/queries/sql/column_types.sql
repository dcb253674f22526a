-- The warehouse type of each column in the relation `column_values`.
SELECT ordinal, column_name,
    CASE WHEN regexp_matches(column_name, 'CPF|CNPJ|EAN|TELEFONE|CEP') OR count(text) = 0 THEN 'STRING'
        WHEN bool_and(is_number) THEN CASE WHEN NOT bool_and(is_whole) THEN 'FLOAT64'
            WHEN count(*) FILTER (as_integer >= -9223372036854775807) < count(text) THEN 'STRING' ELSE 'INT64' END
        WHEN count(as_time) = count(text) THEN 'DATETIME'
        ELSE 'STRING' END AS column_type,
    CASE WHEN column_type = 'DATETIME' AND max(hour(as_time) + minute(as_time)) = 0 THEN 'DATE'
        ELSE column_type END AS type_with_dates,
    count(text) AS filled_count
FROM column_values
GROUP BY ordinal, column_name
