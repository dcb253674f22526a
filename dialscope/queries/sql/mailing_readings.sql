-- One row per row and text column of the contact list, with the readings of its text.
WITH texts AS (
    SELECT row_id,
        list_position(['contrato', 'cpf_cnpj', 'telefone', 'cep', 'carteira', 'valor_aberto', 'parcelas', 'dias_atraso',
            'protocolo', 'vencimento', 'data_recepcao', 'atualizado_em', 'observacao', 'reservado'], name) AS ordinal,
        CASE name WHEN 'valor_aberto' THEN 'VALOR_ABERTO_R' WHEN 'observacao' THEN 'OBSERVAÇÃO'
            ELSE upper(name) END AS column_name,
        CASE WHEN NOT list_contains({{null_words}}, value) THEN value END AS text
    FROM mailing_rows UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_id))))
)
FROM {{readings}}
