-- Exact percentiles of the positive indices by road and peak.
SELECT
    quartier,
    axe_principal,
    est_heure_pointe,
    count(*) AS nb_mesures,
    quantile_cont(indice_congestion::DOUBLE, 0.5) AS indice_p50,
    quantile_cont(indice_congestion::DOUBLE, 0.8) AS indice_p80,
    quantile_cont(indice_congestion::DOUBLE, 0.95) AS indice_p95,
    indice_p95 / avg(indice_congestion) AS facteur_marge
FROM ${timed_facts}
JOIN dim_lieu USING (id_lieu)
WHERE indice_congestion > 0
GROUP BY 1, 2, 3
