-- Every populated subtotal over day, hour and kind of event.
SELECT
    nom_jour, jour_semaine, heure, sous_type AS condition_meteo,
    CASE grouping(nom_jour, heure, sous_type)
        WHEN 7 THEN 'TOTAL GLOBAL'
        WHEN 3 THEN 'Total par JOUR'
        WHEN 5 THEN 'Total par HEURE'
        WHEN 1 THEN 'Jour x Heure'
        ELSE 'Jour x Heure x Meteo'
    END AS dimension_active,
    count(*) AS nb_mesures,
    round(sum(indice_congestion) * 10000 / (count(*) * 10)) / 1000 AS congestion_moyenne,
    round(sum(vitesse_moyenne_kmh) * 100 / (count(*) * 10)) / 10 AS vitesse_moy_kmh,
    sum(volume_vehicules)::BIGINT AS volume_total
FROM ${timed_facts}
JOIN dim_evenement USING (id_evenement)
GROUP BY CUBE (nom_jour, jour_semaine, heure, sous_type)
HAVING count(*) > 0
