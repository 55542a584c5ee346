-- Facts of active places by road and class. Means are rounded as quotients of whole numbers, which is exact.
SELECT
    axe_principal, quartier, arrondissement, type_route,
    count(*) AS nb_mesures,
    round(sum(indice_congestion) * 10000 / (count(*) * 10)) / 1000 AS congestion_moyenne,
    round(max(indice_congestion), 3)::DOUBLE AS congestion_max,
    round(sum(vitesse_moyenne_kmh) * 100 / (count(*) * 10)) / 10 AS vitesse_moyenne,
    round(sum(delai_supplementaire_min) * 100 / count(*)) / 100 AS delai_moyen_min,
    sum(volume_vehicules)::BIGINT AS volume_total,
    count(*) FILTER (flag_incident) AS nb_incidents,
    round(count(*) FILTER (niveau_service IN ('E', 'F')) * 10000 / count(*)) / 100 AS pct_temps_sature
FROM fait_trafic
JOIN dim_lieu USING (id_lieu)
WHERE est_actif
GROUP BY ALL
