-- What became of the lines of each file.
SELECT
    line.file_name,
    count(*) AS nb_lines,
    count(*) FILTER (starts_with(raw_line, 'date_heure,')) AS nb_headers,
    count(refused.line_id) AS nb_rejected,
    nb_lines - nb_headers - nb_rejected - count(loaded.line_id) AS nb_skipped,
    count(loaded.line_id) AS nb_loaded,
    coalesce(sum(volume_vehicules), 0)::BIGINT AS volume_loaded
FROM measure_lines AS line
LEFT JOIN ${rejected_measure_lines} AS refused ON refused.line_id = line.line_id
LEFT JOIN ${loaded_measure_lines} AS loaded ON loaded.line_id = line.line_id
GROUP BY line.file_name
