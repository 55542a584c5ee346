-- Facts of active places by road.
SELECT
    axe_principal, quartier, arrondissement,
    count(*) AS nb_observations,
    avg(indice_congestion) AS indice_cong_moyen,
    avg(vitesse_moyenne_kmh) AS vitesse_moyenne,
    sum(delai_supplementaire_min)::DOUBLE AS delai_total_cumule_min,
    avg(longueur_bouchon_km) AS longueur_bouchon_moy,
    count(*) FILTER (niveau_service = 'F') AS heures_bloquees,
    round(count(*) FILTER (niveau_service IN ('E', 'F')) * 10000 / count(*)) / 100 AS pct_temps_sature
FROM fait_trafic
JOIN dim_lieu USING (id_lieu)
WHERE est_actif
GROUP BY ALL
