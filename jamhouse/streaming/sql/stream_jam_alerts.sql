-- Episodes of saturated readings that last at least ten minutes.
WITH marked AS (
    SELECT *, date_heure > lag(date_heure) OVER in_order + INTERVAL 10 MINUTES AS opens
    FROM ${timely_readings}
    WHERE indice_congestion >= 2.5
    WINDOW in_order AS (PARTITION BY code_segment ORDER BY date_heure)
)
SELECT
    code_segment,
    min(date_heure) AS debut,
    max(date_heure) AS fin,
    count(*) AS nb_lectures,
    max(indice_congestion) AS indice_max,
    bool_or(flag_incident IS TRUE) AS avec_incident
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY code_segment ORDER BY date_heure) AS episode FROM marked)
GROUP BY code_segment, episode
HAVING fin >= debut + INTERVAL 10 MINUTES
