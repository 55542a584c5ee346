-- The measures of the valid readings of known segments.
SELECT
    reading_id,
    reading.date_heure,
    code_segment,
    type_route,
    condition_meteo,
    volume_vehicules,
    round_even(greatest(2, free / indice_congestion) * 100, 0) / 100 AS vitesse_moyenne_kmh,
    free AS vitesse_libre_kmh,
    indice_congestion,
    CASE
        WHEN indice_congestion < 1.11 THEN 'A' WHEN indice_congestion < 1.43 THEN 'B'
        WHEN indice_congestion < 2 THEN 'C' WHEN indice_congestion < 2.5 THEN 'D'
        WHEN indice_congestion < 4 THEN 'E' WHEN indice_congestion >= 4 THEN 'F'
    END AS niveau_service,
    round_even(volume_vehicules / greatest(longueur_km, 0.1) * 1000, 0) / 1000 AS densite_vehicules_km,
    round_even(longueur_km / vitesse_moyenne_kmh * 60 * 100, 0) / 100 AS temps_parcours_min,
    round_even(longueur_km / free * 60 * 100, 0) / 100 AS temps_reference_min,
    round_even(greatest(0, temps_parcours_min - temps_reference_min) * 100, 0) / 100 AS delai_supplementaire_min,
    round_even(greatest(0, indice_congestion - 2) / 2 * longueur_km * 1000, 0) / 1000 AS longueur_bouchon_km,
    coalesce(flag_incident, false) AS flag_incident
FROM ${valid_readings} AS reading
JOIN ${extract_road_segments} USING (code_segment)
JOIN ${attach_hourly_weather} USING (reading_id)
JOIN (
    VALUES ('Voie rapide', 70e0), ('Avenue principale', 50e0), ('Rue secondaire', 30e0), ('Piste', 20e0)
) AS norms (type_route, free) USING (type_route)
