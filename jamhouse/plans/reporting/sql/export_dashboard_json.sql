-- The size and check sum of each export.
SELECT 'stats_globales' AS export_name, count(*) AS nb_records, sum(congestion_moyenne) AS congestion_sum
FROM ${global_kpis}
UNION ALL
SELECT 'axes_critiques', count(*), sum(indice_cong_moyen) FROM ${top_congested_roads}
UNION ALL
SELECT 'axes_critiques_filtres', count(*), sum(indice_cong_moyen) FROM ${district_road_leaderboards}
UNION ALL
SELECT 'impact_meteo', count(*), sum(indice_cong_moyen) FROM ${weather_ranking}
UNION ALL
SELECT 'profil_semaine', count(*), sum(indice_cong_moyen) FROM ${week_profile_by_district} WHERE quartier IS NULL
UNION ALL
SELECT 'profil_semaine_filtre', count(*), sum(indice_cong_moyen)
FROM ${week_profile_by_district}
WHERE quartier IS NOT NULL
UNION ALL
SELECT 'evolution_mensuelle', count(*), sum(congestion_moy) FROM ${monthly_evolution}
UNION ALL
SELECT 'carte_axes', count(*), sum(congestion_moy) FROM ${map_points}
UNION ALL
SELECT 'quartiers', count(*), NULL FROM ${list_districts}
