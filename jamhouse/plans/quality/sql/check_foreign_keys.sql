-- Fact keys that name no member.
SELECT column_name, missing_id, count(*) AS nb_faits, min(id_fait) AS first_id_fait
FROM (
    SELECT 'id_lieu', id_lieu, id_fait FROM fait_trafic ANTI JOIN dim_lieu USING (id_lieu)
    UNION ALL
    SELECT 'id_vehicule', id_vehicule, id_fait FROM fait_trafic ANTI JOIN dim_vehicule USING (id_vehicule)
    UNION ALL
    SELECT 'id_evenement', id_evenement, id_fait FROM fait_trafic ANTI JOIN dim_evenement USING (id_evenement)
    UNION ALL
    SELECT 'id_trajet', id_trajet, id_fait FROM fait_trafic ANTI JOIN dim_trajet USING (id_trajet)
    UNION ALL
    SELECT 'id_capteur', id_capteur, id_fait FROM fait_trafic ANTI JOIN dim_capteur USING (id_capteur)
    UNION ALL
    SELECT 'id_temps', id_temps, id_fait FROM fait_trafic ANTI JOIN ${load_time_dimension} USING (id_temps)
) AS orphans (column_name, missing_id, id_fait)
WHERE missing_id IS NOT NULL
GROUP BY ALL
