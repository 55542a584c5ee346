-- Incoming values that the warehouse's types cannot hold.
SELECT DISTINCT source_name, row_key, rule[1] AS column_name
FROM (
    SELECT 'segments', code_segment, unnest([
        ('code_segment', length(code_segment) > 50),
        ('nom_segment', length(nom_segment) > 200),
        ('axe_principal', length(nom_segment) > 150),
        ('nombre_voies', nombre_voies NOT BETWEEN -32768 AND 32767),
        ('longueur_km', longueur_km >= 99999.9995)
    ])
    FROM ${extract_road_segments}
    UNION ALL
    SELECT 'readings', reading_id::VARCHAR, unnest([
        ('code_segment', length(code_segment) > 50),
        ('indice_congestion', isnan(indice_congestion) OR abs(indice_congestion) >= 9999.99995)
    ])
    FROM traffic_readings
) AS verdicts (source_name, row_key, rule)
WHERE rule[2]
