SELECT line_id, file_name, reason, octet_length(line_bytes) AS byte_count
FROM {{export_lines}}
WHERE reason IS NOT NULL
