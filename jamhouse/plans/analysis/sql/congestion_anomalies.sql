-- Facts far above the lower median of their place, hour and kind of day.
WITH facts AS MATERIALIZED ${timed_facts},
usual AS (
    SELECT
        id_lieu,
        heure,
        est_weekend,
        list_sort(indices)[middle] AS mediane,
        list_sort([abs(index - mediane) FOR index IN indices])[middle] AS ecart_median
    FROM (
        SELECT id_lieu, heure, est_weekend, list(indice_congestion) AS indices, (count(*) + 1) // 2 AS middle
        FROM facts
        GROUP BY ALL
        HAVING count(*) >= 12
    )
)
SELECT
    id_fait,
    id_lieu,
    ts,
    indice_congestion::DOUBLE AS indice_congestion,
    mediane::DOUBLE AS mediane,
    ecart_median::DOUBLE AS ecart_median,
    flag_incident
FROM facts
JOIN usual USING (id_lieu, heure, est_weekend)
WHERE facts.indice_congestion - usual.mediane > greatest(0.5, 5 * usual.ecart_median)
