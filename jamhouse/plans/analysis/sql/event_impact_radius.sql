-- Each located report with every place in its radius and every fact of those places.
WITH reports AS (
    SELECT *, coalesce(ends_at, starts_at + INTERVAL 2 HOURS) AS stops_at
    FROM event_reports
    JOIN dim_evenement USING (id_evenement)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND rayon_impact_km IS NOT NULL
),
reached AS (
    SELECT report_id, id_lieu
    FROM reports, dim_lieu
    WHERE sin(radians(latitude_centre - latitude) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(latitude_centre)) * sin(radians(longitude_centre - longitude) / 2) ^ 2
        <= sin(rayon_impact_km / 6371 / 2) ^ 2
)
SELECT
    report_id,
    sous_type,
    count(DISTINCT id_lieu) AS nb_lieux,
    count(*) FILTER (ts >= starts_at AND ts < stops_at) AS nb_pendant,
    count(*) FILTER (ts < starts_at OR ts >= stops_at) AS nb_hors,
    avg(indice_congestion) FILTER (ts >= starts_at AND ts < stops_at) AS congestion_pendant,
    avg(indice_congestion) FILTER (ts < starts_at OR ts >= stops_at) AS congestion_hors
FROM reports
LEFT JOIN reached USING (report_id)
LEFT JOIN ${ranged_facts} USING (id_lieu)
GROUP BY ALL
