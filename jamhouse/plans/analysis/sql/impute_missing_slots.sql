-- Each place's facts, and the slots between those that are at most an hour apart.
WITH facts AS (
    SELECT
        *,
        date_diff('minute', ts, lead(ts) OVER series) AS gap,
        lead(indice_congestion) OVER series AS next_index,
        lead(volume_vehicules) OVER series AS next_volume
    FROM ${first_facts}
    WINDOW series AS (PARTITION BY id_lieu ORDER BY ts)
)
SELECT id_lieu, ts, indice_congestion::DOUBLE AS indice_congestion, volume_vehicules, flag_donnee_manquante
FROM facts
UNION ALL
SELECT
    id_lieu,
    ts + to_minutes(elapsed),
    indice_congestion + (next_index - indice_congestion) * elapsed / gap,
    round((volume_vehicules * gap + (next_volume::BIGINT - volume_vehicules) * elapsed) / gap)::INT,
    true
FROM (SELECT *, unnest(range(5, gap, 5)) AS elapsed FROM facts WHERE gap <= 60)
