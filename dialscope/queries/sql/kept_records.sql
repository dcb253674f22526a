-- Raw text records that have a start, with null words made null.
SELECT * FROM (
    SELECT record_id, file_name,
        CASE WHEN NOT list_contains({{null_words}}, COLUMNS(* EXCLUDE (record_id, file_name)))
            THEN COLUMNS(* EXCLUDE (record_id, file_name)) END
    FROM cdr_text
)
WHERE callstartdt IS NOT NULL
