-- The five checks for each row of the relation `totals`.
SELECT pool,
    CASE metrica WHEN 'wrap_time_nulo' THEN 'TEMPOS' WHEN 'duplicatas_chave_unica' THEN 'DUPLICIDADE'
        ELSE 'VALORES_AUSENTES' END AS categoria,
    metrica, valor,
    CASE WHEN metrica = 'total_registros' THEN 'INFO' WHEN metrica = 'wrap_time_nulo' THEN 'ALERTA'
        WHEN valor = 0 THEN 'OK' WHEN metrica = 'duplicatas_chave_unica' AND valor * 100 <= size THEN 'ALERTA'
        ELSE 'CRÍTICO' END AS severidade,
    CASE WHEN metrica <> 'total_registros' THEN round_even(valor * 10000 / nullif(size, 0), 0) / 100 END AS percentual
FROM totals UNPIVOT (valor FOR metrica IN (COLUMNS(* EXCLUDE (pool, size))))
