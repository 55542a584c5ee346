-- Facts by month, district and road.
SELECT
    annee, mois, nom_mois, quartier, axe_principal,
    count(*) AS nb_mesures,
    round(sum(indice_congestion) * 10000 / (count(*) * 10)) / 1000 AS congestion_moy,
    round(sum(vitesse_moyenne_kmh) * 100 / (count(*) * 10)) / 10 AS vitesse_moy,
    sum(volume_vehicules)::BIGINT AS volume_total
FROM ${timed_facts}
JOIN dim_lieu USING (id_lieu)
GROUP BY ALL
