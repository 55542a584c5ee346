-- The facts that a load in one batch adds, numbered by line after the stored ones.
SELECT
    (SELECT greatest(max(id_fait), 0) FROM fait_trafic) + row_number() OVER (ORDER BY line_id) AS id_fait,
    id_temps,
    id_lieu,
    (SELECT min(id_vehicule) FROM dim_vehicule WHERE code_vehicule = 'INCONNU') AS id_vehicule,
    id_evenement,
    NULL::BIGINT AS id_trajet,
    (SELECT min(id_capteur) FROM dim_capteur WHERE code_capteur = 'SIM_PYTHON') AS id_capteur,
    volume_vehicules,
    volume_vehicules::DOUBLE AS volume_pce,
    densite_vehicules_km::VARCHAR::DECIMAL(10, 3)::DOUBLE AS densite_vehicules_km,
    vitesse_moyenne_kmh::VARCHAR::DECIMAL(8, 2)::DOUBLE AS vitesse_moyenne_kmh,
    vitesse_libre_kmh::VARCHAR::DECIMAL(8, 2)::DOUBLE AS vitesse_libre_kmh,
    indice_congestion::VARCHAR::DECIMAL(8, 4)::DOUBLE AS indice_congestion,
    niveau_service,
    longueur_bouchon_km::VARCHAR::DECIMAL(8, 3)::DOUBLE AS longueur_bouchon_km,
    temps_parcours_min::VARCHAR::DECIMAL(8, 2)::DOUBLE AS temps_parcours_min,
    temps_reference_min::VARCHAR::DECIMAL(8, 2)::DOUBLE AS temps_reference_min,
    delai_supplementaire_min::VARCHAR::DECIMAL(8, 2)::DOUBLE AS delai_supplementaire_min,
    flag_incident,
    false AS flag_donnee_manquante,
    'BATCH_ETL_001' AS batch_id
FROM ${loaded_measure_lines}
