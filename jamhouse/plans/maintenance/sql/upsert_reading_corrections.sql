-- The reading received last for each segment and slot.
SELECT
    code_segment,
    time_bucket(INTERVAL 5 MINUTES, date_heure) AS creneau,
    reading_id,
    volume_vehicules,
    indice_congestion,
    flag_incident,
    received_at
FROM ${valid_readings}
QUALIFY row_number() OVER (PARTITION BY code_segment, creneau ORDER BY received_at DESC, reading_id DESC) = 1
