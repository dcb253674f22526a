SELECT severidade, metrica, valor, count(*) OVER (PARTITION BY severidade) AS severity_count
FROM {{quality_report}}
WHERE severidade IN ('CRÍTICO', 'ALERTA')
