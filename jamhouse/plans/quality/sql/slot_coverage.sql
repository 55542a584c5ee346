-- Each active critical place in each month. Marks just outside the month bound its first and last silence.
WITH facts AS (SELECT DISTINCT id_lieu, ts, date_trunc('month', ts)::TIMESTAMP AS month FROM ${ranged_facts}),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM facts),
cells AS (SELECT id_lieu, month FROM dim_lieu, months WHERE est_actif AND est_axe_critique),
marks AS (
    SELECT id_lieu, month, ts FROM facts SEMI JOIN cells USING (id_lieu, month)
    UNION ALL
    SELECT id_lieu, month, unnest([month - INTERVAL 5 MINUTES, month + INTERVAL 1 MONTH]) FROM cells
),
silences AS (
    SELECT *, date_diff('minute', lag(ts) OVER (PARTITION BY id_lieu, month ORDER BY ts), ts) // 5 - 1 AS silence
    FROM marks
)
SELECT
    id_lieu,
    year(month)::INT AS annee,
    month(month)::INT AS mois,
    (day(last_day(month)) * 288)::INT AS nb_attendus,
    (count(*) - 2)::INT AS nb_observes,
    100 * nb_observes / nb_attendus AS pct_couverture,
    max(silence)::INT AS plus_long_trou
FROM silences
GROUP BY id_lieu, month
