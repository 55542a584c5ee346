-- The well-formed measure lines.
SELECT * EXCLUDE (file_name, well_formed) FROM ${parsed_measure_lines} WHERE well_formed
