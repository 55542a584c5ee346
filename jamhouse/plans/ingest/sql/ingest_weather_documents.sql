-- One classified row per hour, from the latest good document.
WITH expected (name, kinds) AS (
    SELECT 'time', ['VARCHAR']
    UNION ALL
    SELECT
        unnest(['temperature_2m', 'precipitation', 'rain', 'windspeed_10m', 'visibility']),
        ['DOUBLE', 'BIGINT', 'UBIGINT']
    UNION ALL
    SELECT unnest(['relative_humidity_2m', 'weathercode', 'cloudcover']), ['BIGINT', 'UBIGINT']
),
arrays AS MATERIALIZED (
    SELECT doc_id, fetched_at, name, kinds, json_extract(part, '$[*]') AS items
    FROM (
        SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.hourly.' || name) AS part
        FROM weather_docs, expected
    )
    WHERE json_type(part) = 'ARRAY'
),
good AS (
    SELECT doc_id
    FROM arrays
    GROUP BY doc_id
    HAVING count(*) = 9
        AND count(DISTINCT len(items)) = 1
        AND bool_and(list_has_all(kinds || ['NULL'], [json_type(item) FOR item IN items]))
),
cells AS (
    SELECT doc_id, fetched_at, name, generate_subscripts(items, 1) AS position, unnest(items) ->> '$' AS cell
    FROM arrays
    JOIN good USING (doc_id)
),
hours AS (
    SELECT
        doc_id,
        fetched_at,
        position,
        try_strptime(max(cell) FILTER (name = 'time' AND length(cell) = 16), '%Y-%m-%dT%H:%M') AS date_heure,
        (max(cell) FILTER (name = 'temperature_2m'))::DOUBLE AS temperature_c,
        (max(cell) FILTER (name = 'precipitation'))::DOUBLE AS precipitation_mm,
        (max(cell) FILTER (name = 'rain'))::DOUBLE AS pluie_mm,
        (max(cell) FILTER (name = 'relative_humidity_2m'))::INT AS humidite_pct,
        (max(cell) FILTER (name = 'windspeed_10m'))::DOUBLE AS vent_kmh,
        (max(cell) FILTER (name = 'weathercode'))::INT AS code_meteo_wmo,
        (max(cell) FILTER (name = 'visibility'))::DOUBLE AS visibilite_m,
        (max(cell) FILTER (name = 'cloudcover'))::INT AS couverture_nuages_pct
    FROM cells
    GROUP BY doc_id, fetched_at, position
)
SELECT
    * EXCLUDE (doc_id, fetched_at, position),
    CASE
        WHEN pluie_mm > 10 OR code_meteo_wmo >= 95 THEN 'Orage'
        WHEN pluie_mm > 2.5 THEN 'Pluie forte'
        WHEN pluie_mm > 0.1 THEN 'Pluie legere'
        WHEN code_meteo_wmo IN (1, 2, 3) THEN 'Nuageux'
        ELSE 'Ensoleille'
    END AS condition_meteo,
    CASE condition_meteo
        WHEN 'Orage' THEN 2.0 WHEN 'Pluie forte' THEN 1.6 WHEN 'Pluie legere' THEN 1.2 ELSE 1.0
    END::DOUBLE AS coefficient_impact_trafic,
    year(date_heure)::INT AS annee,
    month(date_heure)::INT AS mois,
    day(date_heure)::INT AS jour,
    hour(date_heure)::INT AS heure,
    (isodow(date_heure) - 1)::INT AS jour_semaine
FROM hours
WHERE date_heure IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date_heure ORDER BY fetched_at DESC, doc_id DESC, position DESC) = 1
