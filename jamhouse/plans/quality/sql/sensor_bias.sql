-- Each source's hourly mean against the facts of the other sources at that place and hour.
WITH facts AS MATERIALIZED (
    SELECT id_lieu, date_trunc('hour', ts) AS hour, id_capteur, indice_congestion
    FROM ${ranged_facts}
    WHERE indice_congestion > 0
),
hours AS (
    SELECT own.id_capteur, mean - avg(indice_congestion) AS difference
    FROM (SELECT id_lieu, hour, id_capteur, avg(indice_congestion) AS mean FROM facts GROUP BY ALL) AS own
    JOIN facts USING (id_lieu, hour)
    WHERE facts.id_capteur != own.id_capteur
    GROUP BY id_lieu, hour, own.id_capteur, mean
)
SELECT id_capteur, count(*) AS nb_heures, avg(difference) AS biais, avg(abs(difference)) AS ecart_absolu, code_capteur
FROM hours
LEFT JOIN dim_capteur USING (id_capteur)
GROUP BY ALL
