-- Volume in passenger-car equivalents by district and vehicle category.
SELECT
    quartier,
    categorie,
    count(*) AS nb_mesures,
    sum(volume_vehicules)::BIGINT AS volume_total,
    sum(volume_vehicules * coefficient_pce)::DOUBLE AS volume_equivalent,
    100 * volume_equivalent
        / nullif(sum(sum(volume_vehicules * coefficient_pce)) OVER (PARTITION BY quartier), 0) AS pct_du_quartier
FROM fait_trafic
JOIN dim_lieu USING (id_lieu)
JOIN dim_vehicule USING (id_vehicule)
GROUP BY quartier, categorie
