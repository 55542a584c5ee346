-- Each place's facts beside what the standard demand profile expects of them.
WITH facts AS (
    SELECT
        *,
        [8, 5, 4, 3, 4, 12, 45, 85, 100, 80, 65, 70, 75, 72, 68, 75, 90, 100, 95, 80, 60, 40, 25, 15][hour(ts) + 1]
            * 0.01 * [1.00, 1.05, 1.02, 1.05, 1.15, 0.70, 0.45][isodow(ts)] AS demand,
        CASE strip_accents(sous_type)
            WHEN 'Pluie legere' THEN 1.25 WHEN 'Pluie forte' THEN 1.6 WHEN 'Orage' THEN 2.1 ELSE 1.0
        END AS weather,
        CASE type_route
            WHEN 'Voie rapide' THEN 80 WHEN 'Avenue principale' THEN 50 WHEN 'Piste' THEN 8 ELSE 20
        END AS base
    FROM ${ranged_facts}
    JOIN dim_lieu USING (id_lieu)
    JOIN dim_evenement USING (id_evenement)
)
SELECT
    id_lieu,
    count(*) AS nb_mesures,
    avg(indice_congestion) AS indice_observe,
    avg(greatest(1, 1 + (demand - 0.3) * weather)) AS indice_attendu,
    sum(volume_vehicules)::BIGINT AS volume_observe,
    sum(trunc(base * demand))::BIGINT AS volume_attendu
FROM facts
GROUP BY id_lieu
