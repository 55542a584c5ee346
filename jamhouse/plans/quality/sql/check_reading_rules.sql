-- How many readings break each rule.
SELECT
    rule[1] AS rule_name,
    nb_rows,
    coalesce(len(rule[2]), 0) AS nb_violations,
    list_min(rule[2]) AS first_reading_id
FROM (
    SELECT count(*) AS nb_rows, unnest([
        ('code_segment_null', list(reading_id) FILTER (code_segment IS NULL)),
        ('date_heure_null', list(reading_id) FILTER (date_heure IS NULL)),
        ('volume_vehicules_null', list(reading_id) FILTER (volume_vehicules IS NULL)),
        ('indice_congestion_null', list(reading_id) FILTER (indice_congestion IS NULL OR isnan(indice_congestion))),
        ('flag_incident_null', list(reading_id) FILTER (flag_incident IS NULL)),
        ('volume_negative', list(reading_id) FILTER (volume_vehicules < 0)),
        ('indice_not_positive', list(reading_id) FILTER (indice_congestion <= 0)),
        ('minute_off_grid', list(reading_id) FILTER (minute(date_heure) % 5 != 0)),
        ('outside_calendar', list(reading_id) FILTER (year(date_heure) NOT BETWEEN 2022 AND 2026))
    ]) AS rule
    FROM traffic_readings
)
