-- Every reading with the weather of its hour, or the defaults.
SELECT
    reading_id,
    reading.date_heure,
    date_trunc('hour', reading.date_heure) AS heure_meteo,
    weather.date_heure IS NOT NULL AS meteo_trouvee,
    coalesce(condition_meteo, 'Nuageux') AS condition_meteo,
    coalesce(pluie_mm, 0) AS pluie_mm,
    coalesce(temperature_c, 26) AS temperature_c
FROM (SELECT DISTINCT * FROM traffic_readings) AS reading
LEFT JOIN ${ingest_weather_documents} AS weather ON weather.date_heure = date_trunc('hour', reading.date_heure)
