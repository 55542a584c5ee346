-- The twenty worst combinations of critical road, time band and rain on Fridays.
SELECT
    nom_jour, tranche_horaire, condition_meteo, quartier, axe_principal,
    count(*) AS nb_mesures,
    round(sum(indice_congestion) * 10000 / (count(*) * 10)) / 1000 AS congestion_moyenne,
    round(max(indice_congestion), 3)::DOUBLE AS congestion_max,
    round(sum(vitesse_moyenne_kmh) * 100 / (count(*) * 10)) / 10 AS vitesse_moy_kmh,
    round(sum(delai_supplementaire_min) * 100 / count(*)) / 100 AS delai_moy_min,
    sum(volume_vehicules)::BIGINT AS nb_vehicules_total,
    count(*) FILTER (flag_incident) AS nb_incidents
FROM ${rainy_facts}
JOIN dim_lieu USING (id_lieu)
WHERE nom_jour = 'Vendredi' AND est_axe_critique
GROUP BY ALL
ORDER BY congestion_moyenne DESC, tranche_horaire, condition_meteo, quartier, axe_principal
LIMIT 20
