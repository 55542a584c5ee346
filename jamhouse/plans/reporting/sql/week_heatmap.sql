-- Seven days by 24 hours, rounded to three decimals and then to two.
WITH cells AS (
    SELECT jour_semaine, heure, round(round(sum(indice_congestion) * 10000 / (count(*) * 10)) / 10) / 100 AS cell
    FROM ${timed_facts}
    GROUP BY ALL
)
SELECT
    jour_semaine,
    nom_jour,
    coalesce(max(cell) FILTER (heure = 0), 1) AS h00,
    coalesce(max(cell) FILTER (heure = 1), 1) AS h01,
    coalesce(max(cell) FILTER (heure = 2), 1) AS h02,
    coalesce(max(cell) FILTER (heure = 3), 1) AS h03,
    coalesce(max(cell) FILTER (heure = 4), 1) AS h04,
    coalesce(max(cell) FILTER (heure = 5), 1) AS h05,
    coalesce(max(cell) FILTER (heure = 6), 1) AS h06,
    coalesce(max(cell) FILTER (heure = 7), 1) AS h07,
    coalesce(max(cell) FILTER (heure = 8), 1) AS h08,
    coalesce(max(cell) FILTER (heure = 9), 1) AS h09,
    coalesce(max(cell) FILTER (heure = 10), 1) AS h10,
    coalesce(max(cell) FILTER (heure = 11), 1) AS h11,
    coalesce(max(cell) FILTER (heure = 12), 1) AS h12,
    coalesce(max(cell) FILTER (heure = 13), 1) AS h13,
    coalesce(max(cell) FILTER (heure = 14), 1) AS h14,
    coalesce(max(cell) FILTER (heure = 15), 1) AS h15,
    coalesce(max(cell) FILTER (heure = 16), 1) AS h16,
    coalesce(max(cell) FILTER (heure = 17), 1) AS h17,
    coalesce(max(cell) FILTER (heure = 18), 1) AS h18,
    coalesce(max(cell) FILTER (heure = 19), 1) AS h19,
    coalesce(max(cell) FILTER (heure = 20), 1) AS h20,
    coalesce(max(cell) FILTER (heure = 21), 1) AS h21,
    coalesce(max(cell) FILTER (heure = 22), 1) AS h22,
    coalesce(max(cell) FILTER (heure = 23), 1) AS h23
FROM (SELECT DISTINCT jour_semaine, nom_jour FROM ${load_time_dimension})
LEFT JOIN cells USING (jour_semaine)
GROUP BY ALL
