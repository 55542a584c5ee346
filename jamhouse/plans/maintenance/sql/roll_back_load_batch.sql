-- The facts of each range and behind each mart, with and without the batch that was loaded last.
WITH latest AS (
    SELECT batch_id FROM fait_trafic WHERE batch_id IS NOT NULL ORDER BY date_chargement DESC, batch_id DESC LIMIT 1
),
marked AS (
    SELECT *, coalesce(batch_id != (FROM latest), true) AS stays FROM ${ranged_facts}
),
at_active_places AS (
    FROM marked WHERE id_lieu IN (SELECT id_lieu FROM dim_lieu WHERE est_actif)
),
under_weather AS (
    FROM marked WHERE id_evenement IN (SELECT id_evenement FROM dim_evenement WHERE type_evenement = 'METEO')
),
covered AS (
    SELECT 'fait_trafic' AS table_name, range_start, stays, indice_congestion FROM marked
    UNION ALL
    SELECT unnest(['vm_trafic_horaire', 'vm_axes_critiques']), NULL, stays, indice_congestion FROM at_active_places
    UNION ALL
    SELECT 'vm_impact_meteo', NULL, stays, indice_congestion FROM under_weather
    UNION ALL
    SELECT 'vm_profil_semaine', NULL, stays, indice_congestion FROM marked
    UNION ALL
    -- A mart without facts is listed too.
    SELECT unnest(['vm_trafic_horaire', 'vm_axes_critiques', 'vm_impact_meteo', 'vm_profil_semaine']), NULL, NULL, NULL
)
SELECT
    table_name,
    range_start,
    (FROM latest) AS batch_id,
    count(stays) AS nb_avant,
    count(*) FILTER (stays) AS nb_apres,
    avg(indice_congestion) FILTER (stays) AS indice_cong_moyen
FROM covered
GROUP BY table_name, range_start
