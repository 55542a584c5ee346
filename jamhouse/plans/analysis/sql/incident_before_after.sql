-- Each incident beside the facts of its place around it.
WITH facts AS MATERIALIZED ${first_facts},
nearby AS (
    SELECT incident.*, other.indice_congestion AS other_index, date_diff('minute', incident.ts, other.ts) AS later
    FROM facts AS incident
    JOIN facts AS other
        ON other.id_lieu = incident.id_lieu
        AND other.ts BETWEEN incident.ts - INTERVAL 30 MINUTES AND incident.ts + INTERVAL 120 MINUTES
    WHERE incident.flag_incident
)
SELECT
    id_fait,
    id_lieu,
    ts,
    indice_congestion::DOUBLE AS indice_congestion,
    (count(*) FILTER (later < 0))::INT AS nb_avant,
    avg(other_index) FILTER (later < 0) AS indice_avant,
    (count(*) FILTER (later BETWEEN 5 AND 30))::INT AS nb_apres,
    avg(other_index) FILTER (later BETWEEN 5 AND 30) AS indice_apres,
    (min(later) FILTER (later > 0 AND other_index < 1.43))::INT AS retour_min
FROM nearby
GROUP BY ALL
