-- The first edge of each segment, with its code, name and class.
SELECT
    *,
    'OSM_' || u || '_' || v || '_' || edge_key AS code_segment,
    coalesce(road_name[1], 'Segment sans nom') AS nom_segment,
    CASE
        WHEN highway[1] IN ('motorway', 'trunk') THEN 'Voie rapide'
        WHEN highway[1] IN ('primary', 'secondary') THEN 'Avenue principale'
        WHEN highway[1] = 'service' THEN 'Piste'
        ELSE 'Rue secondaire'
    END AS type_route
FROM road_edges
QUALIFY row_number() OVER (PARTITION BY u, v, edge_key ORDER BY edge_seq) = 1
