-- Each road's days with the mean over the facts of the last 7 and 28 days.
SELECT DISTINCT
    quartier,
    axe_principal,
    ts::DATE AS jour,
    count(*) OVER today AS nb_mesures,
    avg(indice_congestion) OVER today AS congestion_jour,
    count(*) OVER one_week AS nb_7j,
    avg(indice_congestion) OVER one_week AS congestion_7j,
    count(*) OVER four_weeks AS nb_28j,
    avg(indice_congestion) OVER four_weeks AS congestion_28j
FROM ${ranged_facts}
JOIN dim_lieu USING (id_lieu)
WINDOW
    today AS (PARTITION BY quartier, axe_principal, ts::DATE),
    one_week AS (PARTITION BY quartier, axe_principal ORDER BY ts::DATE RANGE INTERVAL 6 DAYS PRECEDING),
    four_weeks AS (PARTITION BY quartier, axe_principal ORDER BY ts::DATE RANGE INTERVAL 27 DAYS PRECEDING)
