-- Hours per condition, beside figures over all hours.
WITH hours AS MATERIALIZED ${ingest_weather_documents}
SELECT
    condition_meteo,
    row_number() OVER (ORDER BY count(*) DESC, condition_meteo)::INT AS rang,
    count(*) AS nb_heures,
    round(count(*) * 1000 / (SELECT count(*) FROM hours)) / 10 AS pct_heures,
    (SELECT count(*) FROM hours) AS total_heures,
    (SELECT avg(temperature_c) FROM hours) AS temperature_moyenne,
    (SELECT sum(precipitation_mm) FROM hours) AS precipitation_totale
FROM hours
GROUP BY condition_meteo
