-- The models and their sizes.
SELECT 'stg_trafic' AS model_name, 'staging' AS layer, 'view' AS kind, count(*) AS nb_rows FROM ${stage_traffic}
UNION ALL
SELECT 'dim_temps_enrichie', 'warehouse', 'table', count(*) FROM ${enrich_time_dimension}
UNION ALL
SELECT 'fait_trafic_enrichi', 'warehouse', 'table', count(*) FROM ${enrich_facts}
UNION ALL
SELECT 'agg_axes_critiques', 'datamart', 'table', count(*) FROM ${road_summary}
