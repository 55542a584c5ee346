-- The latest reading of each segment.
SELECT
    code_segment,
    reading_id,
    date_heure,
    volume_vehicules,
    indice_congestion,
    CASE
        WHEN indice_congestion < 1.11 THEN 'A' WHEN indice_congestion < 1.43 THEN 'B'
        WHEN indice_congestion < 2 THEN 'C' WHEN indice_congestion < 2.5 THEN 'D'
        WHEN indice_congestion < 4 THEN 'E' WHEN indice_congestion >= 4 THEN 'F'
    END AS niveau_service
FROM ${valid_readings}
WHERE date_heure <= received_at
QUALIFY row_number() OVER (
    PARTITION BY code_segment ORDER BY date_heure DESC, received_at DESC, reading_id DESC
) = 1
