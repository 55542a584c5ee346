-- The size of every object of an adopted warehouse, and what the timed ones hold for July to October 2024.
WITH sizes AS (
    SELECT 'fait_trafic' AS object_name, 'warehouse' AS layer, count(*) AS nb_rows FROM fait_trafic
    UNION ALL SELECT 'dim_lieu', 'warehouse', count(*) FROM dim_lieu
    UNION ALL SELECT 'dim_evenement', 'warehouse', count(*) FROM dim_evenement
    UNION ALL SELECT 'dim_vehicule', 'warehouse', count(*) FROM dim_vehicule
    UNION ALL SELECT 'dim_capteur', 'warehouse', count(*) FROM dim_capteur
    UNION ALL SELECT 'dim_trajet', 'warehouse', count(*) FROM dim_trajet
    UNION ALL SELECT 'dim_temps', 'warehouse', count(*) FROM ${load_time_dimension}
    UNION ALL SELECT mart_name, 'datamart', nb_rows FROM ${refresh_marts}
    UNION ALL SELECT model_name, layer, nb_rows FROM ${build_models}
),
timed AS (
    SELECT 'fait_trafic' AS object_name, ts::DATE AS day, volume_vehicules AS volume FROM ${ranged_facts}
    UNION ALL SELECT 'stg_trafic', ts::DATE, volume_vehicules FROM ${stage_traffic}
    UNION ALL SELECT 'fait_trafic_enrichi', ts::DATE, volume_vehicules FROM ${enrich_facts}
    UNION ALL SELECT 'vm_trafic_horaire', date_complete, volume_total FROM ${mart_hourly_traffic}
)
FROM sizes
LEFT JOIN (
    SELECT
        object_name,
        count(*) FILTER (day BETWEEN '2024-07-01' AND '2024-10-31') AS nb_periode,
        sum(if(day BETWEEN '2024-07-01' AND '2024-10-31', volume, 0))::BIGINT AS volume_periode
    FROM timed
    GROUP BY object_name
) USING (object_name)
