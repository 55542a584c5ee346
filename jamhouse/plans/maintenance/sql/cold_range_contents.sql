-- Which ranges are cold and what each holds. Their size on disk is beyond SQL.
SELECT
    range_start,
    range_start + 37 <= max(max(ts)) OVER () AS is_compacted,
    count(*) AS nb_faits,
    count(DISTINCT id_lieu) AS nb_lieux,
    sum(volume_vehicules)::BIGINT AS volume_total,
    sum(indice_congestion)::DOUBLE AS indice_total
FROM ${ranged_facts}
GROUP BY range_start
