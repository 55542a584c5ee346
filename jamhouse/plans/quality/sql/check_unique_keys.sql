-- Key values that more than one row holds.
SELECT table_name, key_columns, key_value, count(*) AS nb_rows
FROM (
    SELECT 'fait_trafic', 'id_fait', id_fait::VARCHAR FROM fait_trafic
    UNION ALL
    SELECT 'fait_trafic', 'id_temps,id_lieu', id_temps || '|' || id_lieu FROM fait_trafic
    UNION ALL
    SELECT 'dim_lieu', 'id_lieu', id_lieu::VARCHAR FROM dim_lieu
    UNION ALL
    SELECT 'dim_lieu', 'code_segment', code_segment FROM dim_lieu WHERE est_actif
    UNION ALL
    SELECT 'dim_evenement', 'type_evenement,sous_type', type_evenement || '|' || sous_type FROM dim_evenement
    UNION ALL
    SELECT 'dim_vehicule', 'code_vehicule', code_vehicule FROM dim_vehicule
    UNION ALL
    SELECT 'dim_capteur', 'code_capteur', code_capteur FROM dim_capteur
) AS keys (table_name, key_columns, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
