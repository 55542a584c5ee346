-- The segments that fit the place dimension, as its rows.
SELECT
    code_segment,
    nom_segment,
    nom_segment AS axe_principal,
    coalesce(rule.quartier, 'Ville') AS quartier,
    if(rule.quartier IS NULL, 'Ville 5e', rule.arrondissement) AS arrondissement,
    type_route,
    round(length_m) / 1000 AS longueur_km,
    try_cast(nombre_voies AS INT) AS nombre_voies,
    try_cast(capacite_vehicules_h AS INT) AS capacite_vehicules_h,
    est_axe_critique
FROM ${extract_road_segments}
JOIN ${first_edges} USING (code_segment, nom_segment, type_route)
LEFT JOIN district_rules AS rule ON rule.quartier IS NOT NULL AND contains(lower(nom_segment), mot_cle)
WHERE code_segment NOT IN (SELECT row_key FROM ${check_type_bounds} WHERE source_name = 'segments')
QUALIFY row_number() OVER (PARTITION BY code_segment ORDER BY rule_order) = 1
