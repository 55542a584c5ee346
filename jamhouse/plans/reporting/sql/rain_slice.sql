-- Facts under rain, by condition, time band and weekend.
SELECT
    condition_meteo, impact_trafic, tranche_horaire, est_weekend,
    count(*) AS nb_mesures,
    round(sum(indice_congestion) * 10000 / (count(*) * 10)) / 1000 AS congestion_moyenne,
    round(sum(vitesse_moyenne_kmh) * 100 / (count(*) * 10)) / 10 AS vitesse_moy_kmh,
    round(sum(delai_supplementaire_min) * 100 / count(*)) / 100 AS delai_moy_min,
    round(sum(longueur_bouchon_km) * 1000 / count(*)) / 1000 AS longueur_bouchon_moy,
    sum(volume_vehicules)::BIGINT AS volume_total
FROM ${rainy_facts}
GROUP BY ALL
