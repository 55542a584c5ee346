-- All facts by weekday and hour.
SELECT
    nom_jour, jour_semaine, heure,
    avg(indice_congestion) AS indice_cong_moyen,
    avg(vitesse_moyenne_kmh) AS vitesse_moy,
    sum(volume_vehicules)::BIGINT AS volume_total,
    count(*) AS nb_mesures
FROM ${timed_facts}
GROUP BY ALL
