-- The ten most congested roads of each district.
SELECT
    quartier,
    row_number() OVER (district ORDER BY indice_cong_moyen DESC, axe_principal, arrondissement)::INT AS rang,
    axe_principal,
    arrondissement,
    if(length(axe_principal) > 26, left(axe_principal, 26) || '…', axe_principal) AS libelle,
    indice_cong_moyen,
    vitesse_moyenne,
    nb_observations,
    delai_total,
    round(thousandths * 100 / nullif(max(thousandths) OVER district, 0))::INT AS pct_du_max,
    CASE
        WHEN indice_cong_moyen < 1.11 THEN 'A' WHEN indice_cong_moyen < 1.43 THEN 'B'
        WHEN indice_cong_moyen < 2 THEN 'C' WHEN indice_cong_moyen < 2.5 THEN 'D'
        WHEN indice_cong_moyen < 4 THEN 'E' WHEN indice_cong_moyen >= 4 THEN 'F'
    END AS niveau_service
FROM (SELECT *, round(indice_cong_moyen * 1000) AS thousandths FROM ${displayed_roads})
WINDOW district AS (PARTITION BY quartier)
QUALIFY rang <= 10
