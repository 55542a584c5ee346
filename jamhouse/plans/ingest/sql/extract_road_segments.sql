-- The rows of the segment file.
SELECT
    code_segment,
    nom_segment,
    type_route,
    length_m / 1000 AS longueur_km,
    CASE
        WHEN regexp_full_match(lanes[1], '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN trunc(lanes[1]::DOUBLE)::BIGINT
        ELSE 2
    END AS nombre_voies,
    nombre_voies * CASE type_route
        WHEN 'Voie rapide' THEN 2000 WHEN 'Avenue principale' THEN 1500 WHEN 'Piste' THEN 400 ELSE 800
    END AS capacite_vehicules_h,
    vertices[1].lat AS lat_debut,
    vertices[1].lon AS lon_debut,
    vertices[-1].lat AS lat_fin,
    vertices[-1].lon AS lon_fin,
    lat_centre,
    lon_centre,
    EXISTS (FROM district_rules WHERE est_critique AND contains(lower(nom_segment), mot_cle)) AS est_axe_critique
FROM ${first_edges}
JOIN ${segment_centroids} USING (code_segment)
