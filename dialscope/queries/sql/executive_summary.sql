WITH totals AS {{overall_kpis}}
SELECT 'GERAL' AS categoria, 'Total de chamadas' AS metrica, total_chamadas::DOUBLE AS valor,
    '100.00%' AS percentual, '✓' AS status
FROM totals
UNION ALL
SELECT 'GERAL', 'Chamadas atendidas', atendidas,
    printf('%.1f%%', coalesce(round_even(atendidas * 1000 / nullif(total_chamadas, 0), 0) / 10, 0)),
    CASE WHEN atendidas * 5 > total_chamadas THEN '✓' ELSE '⚠' END
FROM totals
UNION ALL
SELECT 'TEMPOS', 'Wrap médio (s)', round_even(avg(wrap_time_sec), 2), '', '✓'
FROM {{enrich_calls}}
UNION ALL
SELECT 'SLA', 'SLA 15s (das atendidas)', sla_15, printf('%.1f%%', round_even(sla_15 * 1000 / atendidas, 0) / 10),
    CASE WHEN sla_15 * 5 >= atendidas * 4 THEN '✓' ELSE '⚠' END
FROM totals WHERE atendidas > 0
