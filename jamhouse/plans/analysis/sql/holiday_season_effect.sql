-- Holidays, weekends and working days by district and season.
WITH kinds AS (
    SELECT
        quartier,
        saison,
        CASE WHEN est_jour_ferie THEN 'ferie' WHEN est_weekend THEN 'weekend' ELSE 'ouvre' END AS type_jour,
        count(*) AS nb_mesures,
        count(DISTINCT date_complete) AS nb_jours,
        avg(indice_congestion) AS congestion_moyenne,
        avg(volume_vehicules) AS volume_moyen
    FROM ${timed_facts}
    JOIN dim_lieu USING (id_lieu)
    GROUP BY ALL
)
SELECT kinds.*, kinds.congestion_moyenne / nullif(working.congestion_moyenne, 0) AS rapport_ouvre
FROM kinds
LEFT JOIN (FROM kinds WHERE type_jour = 'ouvre') AS working USING (quartier, saison)
