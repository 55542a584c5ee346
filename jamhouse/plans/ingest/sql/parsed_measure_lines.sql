-- Every line but the headers, split into its typed fields, with whether it is well-formed.
WITH split AS (
    SELECT *, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS written
    FROM measure_lines
    WHERE NOT starts_with(raw_line, 'date_heure,')
),
unquoted AS (
    SELECT *, [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN written] AS fields FROM split
)
SELECT
    line_id,
    file_name,
    try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') AS date_heure,
    fields[2] AS code_segment,
    fields[3] AS nom_segment,
    fields[4] AS type_route,
    fields[5] AS condition_meteo,
    try_cast(fields[6] AS DOUBLE) AS pluie_mm,
    try_cast(fields[7] AS DOUBLE) AS temperature_c,
    try_cast(fields[8] AS INT) AS volume_vehicules,
    try_cast(fields[9] AS DOUBLE) AS vitesse_moyenne_kmh,
    try_cast(fields[10] AS DOUBLE) AS vitesse_libre_kmh,
    try_cast(fields[11] AS DOUBLE) AS indice_congestion,
    fields[12] AS niveau_service,
    try_cast(fields[13] AS DOUBLE) AS densite_vehicules_km,
    try_cast(fields[14] AS DOUBLE) AS temps_parcours_min,
    try_cast(fields[15] AS DOUBLE) AS temps_reference_min,
    try_cast(fields[16] AS DOUBLE) AS delai_supplementaire_min,
    try_cast(fields[17] AS DOUBLE) AS longueur_bouchon_km,
    try_cast(fields[18] AS BOOLEAN) AS flag_incident,
    try_cast(fields[19] AS DOUBLE) AS lat_centre,
    try_cast(fields[20] AS DOUBLE) AS lon_centre,
    len(fields) = 20
        AND array_to_string(written, ',') = raw_line
        AND (fields[1] IS NULL OR strftime(date_heure, '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM fields[1])
        AND (fields[8] IS NULL OR regexp_full_match(fields[8], '[+-]?\d+') AND volume_vehicules IS NOT NULL)
        AND coalesce(fields[18], 'True') IN ('True', 'False')
        AND list_bool_and([
            regexp_full_match(coalesce(f, '0'), '[+-]?(\d+\.?\d*|\.\d+)')
            FOR f IN list_select(fields, [6, 7, 9, 10, 11, 13, 14, 15, 16, 17, 19, 20])
        ]) AS well_formed
FROM unquoted
