-- Facts by weather condition.
SELECT
    sous_type AS condition_meteo, impact_trafic, coefficient_impact,
    count(*) AS nb_observations,
    avg(indice_congestion) AS indice_cong_moyen,
    avg(vitesse_moyenne_kmh) AS vitesse_moy,
    avg(delai_supplementaire_min) AS delai_moy_min,
    avg(longueur_bouchon_km) AS longueur_bouchon_moy
FROM fait_trafic
JOIN dim_evenement USING (id_evenement)
WHERE type_evenement = 'METEO'
GROUP BY ALL
