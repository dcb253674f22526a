WITH measured AS (
    SELECT *, resourcegroupdesc AS pool, 0 AS min_rows FROM {{kpis_by_hour_group}} WHERE total_chamadas >= 30
)
SELECT hora, resourcegroupdesc, total_chamadas, atendidas, taxa_atendimento,
    z_taxa_atendimento AS z_taxa_atendimento_no_grupo, anomalia_taxa_atendimento AS anomalia_taxa_no_grupo
FROM {{flagged_rows}}
