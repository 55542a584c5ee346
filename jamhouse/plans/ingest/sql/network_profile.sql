-- Segments by class, critical segments and total length.
SELECT
    count(*) AS nb_segments,
    count(*) FILTER (type_route = 'Voie rapide') AS nb_voies_rapides,
    count(*) FILTER (type_route = 'Avenue principale') AS nb_avenues,
    count(*) FILTER (type_route = 'Rue secondaire') AS nb_rues,
    count(*) FILTER (est_axe_critique) AS nb_critiques,
    sum(longueur_km) AS longueur_totale_km
FROM ${extract_road_segments}
