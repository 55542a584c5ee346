-- The timely readings by district and hour.
SELECT
    quartier,
    date_trunc('hour', date_heure) AS heure_debut,
    count(*) AS nb_mesures,
    count(*) FILTER (flag_incident) AS nb_incidents,
    avg(indice_congestion) AS indice_cong_moy,
    max(indice_congestion) AS indice_cong_max,
    sum(volume_vehicules)::BIGINT AS volume_total
FROM ${timely_readings}
JOIN (SELECT code_segment, arg_max(quartier, id_lieu) AS quartier FROM dim_lieu GROUP BY 1) USING (code_segment)
GROUP BY ALL
