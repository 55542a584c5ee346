-- The weekday-by-hour cells of the cube.
SELECT * EXCLUDE (condition_meteo, dimension_active), lpad(heure::VARCHAR, 2, '0') || 'h' AS libelle
FROM ${day_hour_weather_cube}
WHERE nom_jour IS NOT NULL AND heure IS NOT NULL AND condition_meteo IS NULL
