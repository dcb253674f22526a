SELECT 'hora' AS scope, count(*) AS scored, count(*) FILTER (flag_anomalia) AS flagged FROM {{hour_anomalies}}
UNION ALL
SELECT 'grupo', count(*), count(*) FILTER (flag_anomalia) FROM {{group_anomalies}}
UNION ALL
SELECT 'hora_grupo', count(*), count(*) FILTER (anomalia_taxa_no_grupo) FROM {{hour_group_anomalies}}
