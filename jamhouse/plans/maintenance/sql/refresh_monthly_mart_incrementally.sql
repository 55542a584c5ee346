-- The monthly road mart, computed in full.
SELECT
    year(ts)::INT AS annee,
    month(ts)::INT AS mois,
    quartier,
    axe_principal,
    count(*) AS nb_mesures,
    count(*) FILTER (fact.date_chargement >= TIMESTAMP '2024-12-01') AS nb_nouvelles,
    avg(indice_congestion) AS indice_cong_moyen,
    max(indice_congestion)::DOUBLE AS indice_cong_max,
    sum(volume_vehicules)::BIGINT AS volume_total
FROM ${ranged_facts} AS fact
JOIN dim_lieu USING (id_lieu)
GROUP BY ALL
