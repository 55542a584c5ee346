-- Roads ranked within each month, with the change since their previous measured month.
SELECT
    *,
    round(congestion_moy - congestion_mois_precedent, 3) AS variation,
    CASE sign(variation) WHEN 1 THEN 'DETERIORATION' WHEN -1 THEN 'AMELIORATION' ELSE 'STABLE' END AS tendance
FROM (
    SELECT
        * EXCLUDE (nb_mesures),
        rank() OVER (PARTITION BY annee, mois ORDER BY congestion_moy DESC)::INT AS rang_du_mois,
        lag(congestion_moy) OVER road AS congestion_mois_precedent
    FROM ${monthly_road_traffic}
    WINDOW road AS (PARTITION BY quartier, axe_principal ORDER BY annee, mois)
)
