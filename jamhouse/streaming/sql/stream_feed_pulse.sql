-- The distinct readings by source and hour of arrival.
SELECT
    code_capteur,
    date_trunc('hour', received_at) AS heure_debut,
    count(*) AS nb_lectures,
    count(*) FILTER (reading_id IN (SELECT reading_id FROM ${valid_readings})) AS nb_valides,
    max(received_at) AS derniere_arrivee
FROM (SELECT DISTINCT * FROM traffic_readings)
GROUP BY ALL
