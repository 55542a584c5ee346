-- Weekday and hour for each district, and for the town under a null district.
WITH facts AS MATERIALIZED ${timed_facts}
SELECT
    quartier, nom_jour, jour_semaine, heure,
    round(sum(indice_congestion) * 10000 / (count(*) * 10)) / 1000 AS indice_cong_moyen,
    round(sum(vitesse_moyenne_kmh) * 100 / (count(*) * 10)) / 10 AS vitesse_moy,
    sum(volume_vehicules)::BIGINT AS volume_total,
    least(1, greatest(0, (indice_cong_moyen - 1) / 0.9)) AS intensite
FROM (SELECT quartier, facts.* FROM facts JOIN dim_lieu USING (id_lieu) UNION ALL SELECT NULL, * FROM facts)
GROUP BY 1, 2, 3, 4
