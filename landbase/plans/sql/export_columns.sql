-- The baseline under its published column names.
SELECT *
FROM {{ holding_baseline }} AS published (
    decnif, decnome, SA_total_ha, area_total_ha, area_nao_SA_ha, pct_SA,
    n_parcelas, n_parcelas_SA, n_subparcelas, n_subparcelas_SA,
    freg_sede, SA_freg_sede_ha, area_freg_sede_ha, n_parc_freg_sede,
    parcela_sede, nome_parcela_sede, SA_parcela_sede_ha, area_parcela_sede_ha, lat, lon
)
