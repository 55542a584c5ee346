-- The twenty longest critical segments.
SELECT
    row_number() OVER (ORDER BY length_m DESC, edge_seq)::INT AS rang,
    code_segment,
    nom_segment,
    length_m / 1000 AS longueur_km
FROM ${first_edges}
WHERE EXISTS (FROM district_rules WHERE est_critique AND contains(lower(nom_segment), mot_cle))
QUALIFY rang <= 20
