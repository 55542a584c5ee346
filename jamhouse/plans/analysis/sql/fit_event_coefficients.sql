-- The least-squares factor of each kind of event on dry weather's excess congestion, fact by fact.
WITH facts AS (
    SELECT
        type_evenement,
        sous_type,
        indice_congestion - 1 AS excess,
        avg(excess) FILTER (strip_accents(sous_type) IN ('Ensoleille', 'Nuageux'))
            OVER (PARTITION BY type_route, heure, est_weekend) AS baseline
    FROM ${timed_facts}
    JOIN dim_lieu USING (id_lieu)
    JOIN dim_evenement USING (id_evenement)
    WHERE indice_congestion > 0
),
declared AS (
    SELECT type_evenement, sous_type, arg_max(coefficient_impact, id_evenement)::DOUBLE AS coefficient_declare
    FROM dim_evenement
    GROUP BY ALL
)
SELECT
    type_evenement,
    sous_type,
    count(*) AS nb_mesures,
    sum(excess * baseline) / nullif(sum(baseline * baseline), 0) AS coefficient_appris,
    coefficient_declare
FROM facts
JOIN declared USING (type_evenement, sous_type)
WHERE baseline IS NOT NULL
GROUP BY ALL
