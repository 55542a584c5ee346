-- Every measure line with its keys and the first reason to refuse it.
SELECT
    line.*,
    id_temps,
    id_lieu,
    id_evenement,
    CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN id_temps IS NULL THEN 'time'
        WHEN id_lieu IS NULL THEN 'place'
        WHEN id_evenement IS NULL THEN 'event'
        WHEN niveau_service IS NULL OR flag_incident IS NULL OR (
            volume_vehicules + vitesse_moyenne_kmh + vitesse_libre_kmh + indice_congestion + temps_parcours_min
            + temps_reference_min + delai_supplementaire_min + longueur_bouchon_km
        ) IS NULL THEN 'required'
        WHEN least(volume_vehicules, vitesse_moyenne_kmh, delai_supplementaire_min) < 0
            OR least(vitesse_libre_kmh, indice_congestion) <= 0
            OR NOT regexp_full_match(niveau_service, '[A-F]') THEN 'range'
        WHEN try_cast(volume_vehicules AS DECIMAL(10, 2)) IS NULL
            OR abs(densite_vehicules_km) >= 9999999.9995
            OR indice_congestion >= 9999.99995
            OR abs(longueur_bouchon_km) >= 99999.9995
            OR greatest(vitesse_moyenne_kmh, vitesse_libre_kmh, delai_supplementaire_min) >= 999999.995
            OR greatest(abs(temps_parcours_min), abs(temps_reference_min)) >= 999999.995 THEN 'overflow'
    END AS reason
FROM ${parsed_measure_lines} AS line
LEFT JOIN ${load_time_dimension} AS slot ON slot.date_heure = date_trunc('minute', line.date_heure)
LEFT JOIN (SELECT code_segment, max(id_lieu) AS id_lieu FROM dim_lieu GROUP BY 1) USING (code_segment)
LEFT JOIN (
    SELECT strip_accents(sous_type) AS condition_meteo, max(id_evenement) AS id_evenement
    FROM dim_evenement
    WHERE condition_meteo IN ('Ensoleille', 'Nuageux', 'Pluie legere', 'Pluie forte', 'Orage')
    GROUP BY 1
) USING (condition_meteo)
