-- Every populated level of the time hierarchy.
SELECT
    annee, mois, jour_mois, heure, minute,
    grouping(annee, mois, jour_mois, heure, minute)::INT AS niveau,
    count(*) AS nb_mesures,
    round(sum(indice_congestion) * 10000 / (count(*) * 10)) / 1000 AS congestion_moyenne,
    round(min(vitesse_moyenne_kmh), 1)::DOUBLE AS vitesse_min_kmh,
    round(sum(vitesse_moyenne_kmh) * 100 / (count(*) * 10)) / 10 AS vitesse_moy_kmh,
    round(max(indice_congestion), 3)::DOUBLE AS congestion_max,
    sum(volume_vehicules)::BIGINT AS volume_total,
    round(sum(delai_supplementaire_min) * 100 / count(*)) / 100 AS delai_moy_min
FROM ${timed_facts}
GROUP BY ROLLUP (annee, mois, jour_mois, heure, minute)
HAVING count(*) > 0
