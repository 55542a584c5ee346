-- Each source's readings by day of arrival.
SELECT
    code_capteur,
    received_at::DATE AS jour,
    count(*) AS nb_lignes,
    count(DISTINCT reading_id) AS nb_lectures,
    count(DISTINCT reading_id) FILTER (reading_id IN (SELECT reading_id FROM ${valid_readings})) AS nb_valides,
    count(DISTINCT reading_id) FILTER (received_at > date_heure + INTERVAL 1 HOUR) AS nb_tardives,
    count(DISTINCT reading_id) FILTER (received_at < date_heure) AS nb_futures,
    100 * nb_valides / nb_lectures AS pct_valides,
    max(declared)::INT AS fiabilite_pct
FROM traffic_readings
LEFT JOIN (
    SELECT code_capteur, arg_min(fiabilite_pct, id_capteur) AS declared FROM dim_capteur GROUP BY 1
) USING (code_capteur)
GROUP BY 1, 2
