-- Each reading once, if it has a segment, a time, a volume and a usable index.
SELECT DISTINCT *
FROM traffic_readings
WHERE code_segment IS NOT NULL AND date_heure IS NOT NULL AND volume_vehicules >= 0
    AND indice_congestion > 0 AND indice_congestion < 10000
