-- The headline figures.
SELECT
    count(*) AS total_mesures,
    round(sum(indice_congestion) * 10000 / (count(*) * 10)) / 1000 AS congestion_moyenne,
    round(sum(vitesse_moyenne_kmh) * 100 / (count(*) * 10)) / 10 AS vitesse_moyenne,
    sum(volume_vehicules)::BIGINT AS volume_total,
    sum(flag_incident::INT)::BIGINT AS total_incidents,
    sum((niveau_service = 'F')::INT)::BIGINT AS heures_bloquees,
    CASE
        WHEN congestion_moyenne < 1.11 THEN 'A' WHEN congestion_moyenne < 1.43 THEN 'B'
        WHEN congestion_moyenne < 2 THEN 'C' WHEN congestion_moyenne < 2.5 THEN 'D'
        WHEN congestion_moyenne < 4 THEN 'E' WHEN congestion_moyenne >= 4 THEN 'F'
    END AS niveau_global
FROM fait_trafic
