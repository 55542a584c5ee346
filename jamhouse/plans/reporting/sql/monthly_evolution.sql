-- All facts by month.
SELECT
    annee, mois, nom_mois,
    left(nom_mois, 3) || ' ' || annee AS libelle,
    round(sum(indice_congestion) * 10000 / (count(*) * 10)) / 1000 AS congestion_moy,
    round(sum(vitesse_moyenne_kmh) * 100 / (count(*) * 10)) / 10 AS vitesse_moy,
    sum(volume_vehicules)::BIGINT AS volume_total
FROM ${timed_facts}
GROUP BY ALL
