-- The ranges that hold facts.
SELECT
    'range_start=' || range_start AS chunk_name,
    range_start,
    range_start + 7 AS range_end,
    count(*) AS nb_faits,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    sum(volume_vehicules)::BIGINT AS volume_total
FROM ${ranged_facts}
GROUP BY range_start
