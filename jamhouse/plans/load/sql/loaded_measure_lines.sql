-- The first accepted line of each place and slot that has no fact yet.
SELECT *
FROM ${screened_measure_lines}
ANTI JOIN fait_trafic USING (id_temps, id_lieu)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id_temps, id_lieu ORDER BY line_id) = 1
