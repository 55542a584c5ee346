-- The lines that the fact load refuses.
SELECT line_id, file_name, reason FROM ${screened_measure_lines} WHERE reason IS NOT NULL
