-- The place dimension after merging the road extract as of 15 January 2025.
WITH incoming AS MATERIALIZED ${acceptable_places},
newest_active AS (
    SELECT * REPLACE (longueur_km::DOUBLE AS longueur_km)
    FROM dim_lieu
    WHERE est_actif
    QUALIFY row_number() OVER (PARTITION BY code_segment ORDER BY id_lieu DESC) = 1
),
untouched AS (
    SELECT code_segment
    FROM incoming
    JOIN newest_active USING (code_segment, axe_principal, type_route, nombre_voies, longueur_km)
    UNION
    SELECT row_key FROM ${check_type_bounds} WHERE source_name = 'segments'
)
SELECT
    code_segment,
    id_lieu AS stored_id,
    version::INT AS version,
    axe_principal,
    type_route,
    nombre_voies::INT AS nombre_voies,
    longueur_km::DOUBLE AS longueur_km,
    date_debut_validite,
    if(closes, coalesce(date_fin_validite, DATE '2025-01-15'), date_fin_validite) AS date_fin_validite,
    est_actif AND NOT closes AS est_actif
FROM (SELECT *, est_actif AND code_segment NOT IN (FROM untouched) AS closes FROM dim_lieu)
UNION ALL
SELECT
    code_segment,
    NULL,
    (SELECT coalesce(max(version), 0) + 1 FROM dim_lieu WHERE dim_lieu.code_segment = incoming.code_segment),
    axe_principal,
    type_route,
    nombre_voies,
    longueur_km,
    DATE '2025-01-15',
    NULL,
    true
FROM incoming
WHERE code_segment NOT IN (FROM untouched)
