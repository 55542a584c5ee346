-- The places that a load adds, numbered by code after the stored ones.
SELECT
    (SELECT greatest(max(id_lieu), 0) FROM dim_lieu) + row_number() OVER (ORDER BY code_segment) AS id_lieu,
    *,
    true AS est_actif,
    1 AS version
FROM ${acceptable_places}
WHERE code_segment NOT IN (SELECT code_segment FROM dim_lieu)
