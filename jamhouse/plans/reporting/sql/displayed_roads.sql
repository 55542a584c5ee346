-- Facts of active places by road, rounded for display.
SELECT
    axe_principal, quartier, arrondissement,
    round(sum(indice_congestion) * 10000 / (count(*) * 10)) / 1000 AS indice_cong_moyen,
    round(sum(vitesse_moyenne_kmh) * 100 / (count(*) * 10)) / 10 AS vitesse_moyenne,
    count(*) AS nb_observations,
    round(sum(delai_supplementaire_min))::BIGINT AS delai_total,
    round(count(*) FILTER (niveau_service IN ('E', 'F')) * 10000 / count(*)) / 100 AS pct_temps_sature
FROM fait_trafic
JOIN dim_lieu USING (id_lieu)
WHERE est_actif
GROUP BY ALL
