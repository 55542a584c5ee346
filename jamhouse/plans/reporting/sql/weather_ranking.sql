-- Weather conditions, worst first.
SELECT
    row_number() OVER (
        ORDER BY indice_cong_moyen DESC, condition_meteo, impact_trafic, coefficient_impact
    )::INT AS rang,
    * EXCLUDE (coefficient_impact)
FROM (
    SELECT
        sous_type AS condition_meteo, impact_trafic, coefficient_impact,
        round(sum(indice_congestion) * 10000 / (count(*) * 10)) / 1000 AS indice_cong_moyen,
        round(sum(vitesse_moyenne_kmh) * 100 / (count(*) * 10)) / 10 AS vitesse_moy,
        count(*) AS nb_observations,
        round(sum(delai_supplementaire_min) * 100 / count(*)) / 100 AS delai_moy_min
    FROM fait_trafic
    JOIN dim_evenement USING (id_evenement)
    WHERE type_evenement = 'METEO'
    GROUP BY ALL
)
