-- The places and hours that are saturated on many working days.
SELECT
    id_lieu,
    heure,
    count(DISTINCT date_complete) AS nb_jours,
    count(DISTINCT date_complete) FILTER (indice_congestion >= 2.5) AS nb_jours_satures,
    nb_jours_satures / nb_jours AS part_jours_satures,
    avg(indice_congestion) AS congestion_moyenne
FROM ${timed_facts}
WHERE NOT est_weekend AND NOT est_jour_ferie
GROUP BY id_lieu, heure
HAVING nb_jours_satures >= 3 AND 4 * nb_jours_satures >= nb_jours
