-- What an empty warehouse holds for each road after one daily load.
WITH facts AS (
    SELECT measure.*, axe_principal, quartier, arrondissement
    FROM ${derive_traffic_measures} AS measure
    JOIN ${acceptable_places} USING (code_segment)
    WHERE minute(date_heure) % 5 = 0
        AND year(date_heure) BETWEEN 2022 AND 2026
        AND condition_meteo IN (SELECT strip_accents(sous_type) FROM dim_evenement)
        AND NOT (
            try_cast(volume_vehicules AS DECIMAL(10, 2)) IS NULL
            OR abs(densite_vehicules_km) >= 9999999.9995
            OR indice_congestion >= 9999.99995
            OR abs(longueur_bouchon_km) >= 99999.9995
            OR greatest(vitesse_moyenne_kmh, vitesse_libre_kmh, delai_supplementaire_min) >= 999999.995
            OR greatest(abs(temps_parcours_min), abs(temps_reference_min)) >= 999999.995
        )
    QUALIFY row_number() OVER (PARTITION BY code_segment, date_trunc('minute', date_heure) ORDER BY reading_id) = 1
)
SELECT
    axe_principal,
    quartier,
    arrondissement,
    count(*) AS nb_observations,
    avg(indice_congestion::VARCHAR::DECIMAL(8, 4)) AS indice_cong_moyen,
    avg(vitesse_moyenne_kmh) AS vitesse_moyenne,
    sum(delai_supplementaire_min) AS delai_total_cumule_min,
    count(*) FILTER (niveau_service = 'F') AS heures_bloquees,
    count(*) FILTER (condition_meteo IN ('Pluie legere', 'Pluie forte', 'Orage')) AS nb_sous_pluie
FROM facts
GROUP BY ALL
