-- Every reading with the version of its segment that was valid on its day.
SELECT
    reading_id,
    reading.code_segment,
    date_heure,
    count(id_lieu)::INT AS nb_candidats,
    max(id_lieu) AS id_lieu,
    arg_max(version, id_lieu)::INT AS version,
    arg_max(axe_principal, id_lieu) AS axe_principal,
    arg_max(nombre_voies, id_lieu)::INT AS nombre_voies
FROM (SELECT DISTINCT * FROM traffic_readings) AS reading
LEFT JOIN dim_lieu AS place
    ON place.code_segment = reading.code_segment
    AND date_debut_validite <= date_heure::DATE
    AND date_heure::DATE < coalesce(date_fin_validite, DATE 'infinity')
GROUP BY reading_id, reading.code_segment, date_heure
