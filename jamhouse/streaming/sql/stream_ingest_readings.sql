-- What becomes of every reading.
WITH screened AS (
    SELECT
        reading.*,
        id_temps,
        id_lieu,
        CASE
            WHEN reading_id NOT IN (SELECT reading_id FROM ${valid_readings}) THEN 'invalid'
            WHEN id_temps IS NULL THEN 'time'
            WHEN id_lieu IS NULL THEN 'place'
            ELSE 'loaded'
        END AS statut
    FROM (SELECT DISTINCT * FROM traffic_readings) AS reading
    LEFT JOIN ${load_time_dimension} AS slot ON slot.date_heure = date_trunc('minute', reading.date_heure)
    LEFT JOIN (SELECT code_segment, max(id_lieu) AS id_lieu FROM dim_lieu GROUP BY 1) USING (code_segment)
)
SELECT reading_id, statut, id_temps, id_lieu, volume_vehicules, indice_congestion FROM screened WHERE statut = 'loaded'
UNION ALL
SELECT reading_id, statut, NULL, NULL, NULL, NULL FROM screened WHERE statut != 'loaded'
