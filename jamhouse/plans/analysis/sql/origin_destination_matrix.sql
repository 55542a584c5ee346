-- Facts by origin, destination and peak.
SELECT
    quartier_origine,
    quartier_destination,
    est_heure_pointe,
    count(*) AS nb_mesures,
    count(DISTINCT id_lieu) AS nb_lieux,
    sum(volume_vehicules)::BIGINT AS volume_total,
    avg(indice_congestion) AS congestion_moyenne,
    avg(indice_congestion * duree_reference_min) AS duree_estimee_min
FROM ${timed_facts}
JOIN dim_trajet USING (id_trajet)
GROUP BY ALL
