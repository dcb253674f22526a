-- Treated calls with the labels that the loader takes for missing made null.
SELECT * REPLACE (
    CASE WHEN NOT list_contains({{load_null_words}}, resourcegroupdesc) THEN resourcegroupdesc END AS resourcegroupdesc,
    CASE WHEN NOT list_contains({{load_null_words}}, disposition_desc) THEN disposition_desc END AS disposition_desc
)
FROM {{enrich_calls}}
