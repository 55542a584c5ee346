-- How often a queue reaches the place that feeds it five minutes later.
WITH facts AS MATERIALIZED (
    SELECT id_lieu, u, v, ts, indice_congestion > 2 AS queued
    FROM ${first_facts}
    JOIN ${place_nodes} USING (id_lieu)
)
SELECT
    behind.id_lieu AS id_amont,
    ahead.id_lieu AS id_aval,
    count(*) AS nb_occasions,
    count(*) FILTER (later.queued) AS nb_remontees,
    nb_remontees / nb_occasions AS taux_remontee
FROM facts AS ahead
JOIN facts AS behind ON behind.v = ahead.u AND behind.u != ahead.v AND behind.ts = ahead.ts
JOIN facts AS later ON later.id_lieu = behind.id_lieu AND later.ts = behind.ts + INTERVAL 5 MINUTES
WHERE ahead.queued AND NOT behind.queued
GROUP BY 1, 2
