-- Unbroken runs of saturated slots. Within a run, time less position is constant.
SELECT
    id_lieu,
    min(ts) AS debut,
    max(ts) + INTERVAL 5 MINUTES AS fin,
    first(ts ORDER BY indice_congestion DESC, ts) AS pic,
    (count(*) * 5)::INT AS duree_min,
    max(indice_congestion)::DOUBLE AS indice_max,
    max(longueur_bouchon_km)::DOUBLE AS bouchon_max_km,
    sum(delai_supplementaire_min * volume_vehicules)::DOUBLE AS retard_vehicules_min,
    bool_or(flag_incident) AS avec_incident
FROM (
    SELECT *, ts - to_minutes(5 * row_number() OVER (PARTITION BY id_lieu ORDER BY ts)) AS run
    FROM ${first_facts}
    WHERE indice_congestion >= 2.5
)
GROUP BY id_lieu, run
