-- Each district's hourly congestion against the rain of up to three hours before.
WITH hours AS (
    SELECT
        quartier,
        date_trunc('hour', ts) AS hour,
        sum(indice_congestion) * 10000 / (count(*) * 10000) AS congestion
    FROM ${ranged_facts}
    JOIN dim_lieu USING (id_lieu)
    GROUP BY ALL
)
SELECT
    quartier,
    decalage_h,
    count(*) AS nb_heures,
    CASE
        WHEN count(DISTINCT congestion) > 1 AND count(DISTINCT pluie_mm) > 1 THEN corr(congestion, pluie_mm)
    END AS correlation
FROM (SELECT *, unnest([0, 1, 2, 3]) AS decalage_h FROM hours)
JOIN ${ingest_weather_documents} ON date_heure = hour - to_hours(decalage_h)
WHERE pluie_mm IS NOT NULL
GROUP BY ALL
