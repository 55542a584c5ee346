-- The stretches without weather between two hours that have it.
SELECT
    date_heure + INTERVAL 1 HOUR AS debut,
    lead(date_heure) OVER (ORDER BY date_heure) AS fin,
    date_diff('hour', debut, fin) AS nb_heures
FROM ${ingest_weather_documents}
WHERE minute(date_heure) = 0
QUALIFY nb_heures > 0
