-- Each place's hourly flow as a share of its capacity.
WITH hours AS (
    SELECT
        id_lieu,
        date_trunc('hour', ts) AS hour,
        12 * sum(volume_vehicules) / sum(capacite_vehicules_h) AS share
    FROM ${first_facts}
    JOIN dim_lieu USING (id_lieu)
    WHERE volume_vehicules >= 0 AND capacite_vehicules_h > 0
    GROUP BY ALL
)
SELECT
    id_lieu,
    count(*) AS nb_heures,
    count(*) FILTER (share >= 0.85) AS nb_heures_pleines,
    avg(share) AS charge_moyenne,
    max(share) AS charge_max,
    first(hour ORDER BY share DESC, hour) AS heure_max
FROM hours
GROUP BY id_lieu
