-- One row per kept record and field, with the readings of its text.
WITH texts AS (
    FROM {{kept_records}} UNPIVOT INCLUDE NULLS (text FOR coluna IN (COLUMNS(* EXCLUDE (record_id, file_name))))
)
SELECT *, coluna LIKE '%dt' OR coluna = 'timephonestartingringing' AS is_time_field FROM {{readings}}
