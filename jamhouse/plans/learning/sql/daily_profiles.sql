-- The mean positive index in each time band, for the places measured in all four.
SELECT
    id_lieu,
    avg(indice_congestion) FILTER (tranche_horaire LIKE '%matin%') AS matin,
    avg(indice_congestion) FILTER (tranche_horaire LIKE 'Journee%') AS journee,
    avg(indice_congestion) FILTER (tranche_horaire LIKE '%soir%') AS soir,
    avg(indice_congestion) FILTER (tranche_horaire LIKE 'Nuit%') AS nuit
FROM ${timed_facts}
WHERE indice_congestion > 0
GROUP BY id_lieu
HAVING count(DISTINCT tranche_horaire) = 4
