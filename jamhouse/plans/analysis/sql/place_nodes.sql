-- The start and end node of each place whose code names them.
SELECT id_lieu, split_part(code_segment, '_', 2) AS u, split_part(code_segment, '_', 3) AS v
FROM dim_lieu
WHERE regexp_full_match(code_segment, 'OSM(_-?\d+){3}')
