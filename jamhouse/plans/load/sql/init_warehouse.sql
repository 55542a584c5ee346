-- The members that a set-up stores: the lowest id of each natural key.
SELECT table_name, min(id) AS member_id, natural_key, arg_min(name, id) AS member_name
FROM (
    SELECT 'dim_vehicule', id_vehicule, code_vehicule, '', nom_vehicule FROM dim_vehicule
    UNION ALL
    SELECT 'dim_evenement', id_evenement, type_evenement || '/' || sous_type, sous_type, nom_evenement
    FROM dim_evenement
    UNION ALL
    SELECT 'dim_capteur', id_capteur, code_capteur, '', nom_capteur FROM dim_capteur
) AS members (table_name, id, natural_key, subtype, name)
GROUP BY table_name, natural_key, subtype
