-- Each mart's size, and the number and mean congestion of the facts that it must cover.
WITH at_active_places AS (
    SELECT indice_congestion FROM fait_trafic JOIN dim_lieu USING (id_lieu) WHERE est_actif
)
SELECT
    'vm_trafic_horaire' AS mart_name,
    (SELECT count(*) FROM ${mart_hourly_traffic}) AS nb_rows,
    count(*) AS nb_faits,
    avg(indice_congestion) AS indice_cong_moyen
FROM at_active_places
UNION ALL
SELECT 'vm_axes_critiques', (SELECT count(*) FROM ${mart_road_congestion}), count(*), avg(indice_congestion)
FROM at_active_places
UNION ALL
SELECT 'vm_impact_meteo', (SELECT count(*) FROM ${mart_weather_impact}), count(*), avg(indice_congestion)
FROM fait_trafic
JOIN dim_evenement USING (id_evenement)
WHERE type_evenement = 'METEO'
UNION ALL
SELECT 'vm_profil_semaine', (SELECT count(*) FROM ${mart_week_profile}), count(*), avg(indice_congestion)
FROM fait_trafic
