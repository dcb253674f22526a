WITH cells AS (
    SELECT * REPLACE (CASE WHEN NOT list_contains({{load_null_words}}, text) THEN text END AS text)
    FROM {{mailing_readings}}
)
SELECT row_id,
    max(as_integer) FILTER (ordinal = 1) AS contrato,
    max(text) FILTER (ordinal = 2) AS cpf_cnpj,
    max(text) FILTER (ordinal = 3) AS telefone,
    max(text) FILTER (ordinal = 4) AS cep,
    max(text) FILTER (ordinal = 5) AS carteira,
    max(as_double) FILTER (ordinal = 6 AND isfinite(as_double)) AS valor_aberto,
    max(as_double) FILTER (ordinal = 7 AND isfinite(as_double)) AS parcelas,
    max(as_integer) FILTER (ordinal = 8) AS dias_atraso,
    max(text) FILTER (ordinal = 9) AS protocolo,
    max(as_time::DATE) FILTER (ordinal = 10) AS vencimento,
    max(text) FILTER (ordinal = 11) AS data_recepcao,
    max(as_time) FILTER (ordinal = 12) AS atualizado_em,
    max(text) FILTER (ordinal = 13) AS observacao,
    max(text) FILTER (ordinal = 14) AS reservado
FROM cells
GROUP BY row_id
