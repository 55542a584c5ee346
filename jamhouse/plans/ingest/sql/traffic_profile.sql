-- Lines per level of service, beside figures over all lines.
WITH measures AS MATERIALIZED ${read_measure_files}
SELECT
    niveau_service,
    count(*) AS nb_mesures,
    round(count(*) * 1000 / (SELECT count(*) FROM measures)) / 10 AS pct_mesures,
    (SELECT count(*) FROM measures) AS total_mesures,
    (SELECT count(DISTINCT code_segment) FROM measures) AS nb_segments,
    (SELECT avg(volume_vehicules) FROM measures) AS volume_moyen,
    (SELECT avg(vitesse_moyenne_kmh) FROM measures) AS vitesse_moyenne,
    (SELECT avg(indice_congestion) FROM measures) AS indice_moyen
FROM measures
GROUP BY niveau_service
