-- Length-weighted centres, with lengths from the ellipsoid's two radii of curvature.
WITH edges AS ${first_edges},
pieces AS (
    SELECT code_segment, vertices, unnest(vertices[:-2]) AS a, unnest(vertices[2:]) AS b FROM edges
),
weighted AS (
    SELECT
        *,
        radians((a.lat + b.lat) / 2) AS phi,
        1 - 0.00669438 * sin(phi) ^ 2 AS w,
        sqrt(((b.lon - a.lon) * cos(phi) / w ^ 0.5) ^ 2 + ((b.lat - a.lat) * 0.99330562 / w ^ 1.5) ^ 2) AS weight
    FROM pieces
)
SELECT
    code_segment,
    (count(*) + 1)::INT AS nb_vertices,
    coalesce(sum(weight * (a.lat + b.lat) / 2) / nullif(sum(weight), 0), min(vertices[1].lat)) AS lat_centre,
    coalesce(sum(weight * (a.lon + b.lon) / 2) / nullif(sum(weight), 0), min(vertices[1].lon)) AS lon_centre
FROM weighted
GROUP BY code_segment
