-- Every populated level of the place hierarchy, in report order.
SELECT
    arrondissement, quartier, axe_principal, nom_segment,
    'Niveau ' || CASE grouping(arrondissement, quartier, axe_principal, nom_segment)
        WHEN 0 THEN 'SEGMENT' WHEN 1 THEN 'AXE' WHEN 3 THEN 'QUARTIER' WHEN 7 THEN 'ARRONDISSEMENT' ELSE 'VILLE'
    END AS niveau_drill,
    count(*) AS nb_mesures,
    round(sum(indice_congestion) * 10000 / (count(*) * 10)) / 1000 AS congestion_moyenne,
    round(sum(vitesse_moyenne_kmh) * 100 / (count(*) * 10)) / 10 AS vitesse_moy_kmh,
    round(sum(delai_supplementaire_min) * 100 / count(*)) / 100 AS delai_moy_min,
    sum(volume_vehicules)::BIGINT AS volume_total,
    count(*) FILTER (niveau_service IN ('E', 'F')) AS heures_saturees,
    row_number() OVER (
        ORDER BY arrondissement, quartier, axe_principal, congestion_moyenne DESC, nom_segment
    ) AS rang
FROM fait_trafic
JOIN dim_lieu USING (id_lieu)
GROUP BY ROLLUP (arrondissement, quartier, axe_principal, nom_segment)
HAVING count(*) > 0
