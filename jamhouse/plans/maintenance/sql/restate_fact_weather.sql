-- The facts whose weather differs from that of their hour.
WITH kinds AS (
    SELECT id_evenement, strip_accents(sous_type) AS label
    FROM dim_evenement
    WHERE type_evenement = 'METEO' AND label IN ('Ensoleille', 'Nuageux', 'Pluie legere', 'Pluie forte', 'Orage')
)
SELECT
    id_fait,
    id_temps,
    id_lieu,
    stored.id_evenement AS id_evenement_avant,
    max(actual.id_evenement) AS id_evenement,
    stored.label AS condition_avant,
    actual.label AS condition_apres
FROM ${ranged_facts}
JOIN kinds AS stored USING (id_evenement)
JOIN ${ingest_weather_documents} ON date_heure = date_trunc('hour', ts)
JOIN kinds AS actual ON actual.label = condition_meteo
WHERE stored.label != actual.label
GROUP BY ALL
