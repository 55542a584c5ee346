-- The facts under a weather event with rain, joined to the calendar.
SELECT *, sous_type AS condition_meteo
FROM ${timed_facts}
JOIN dim_evenement USING (id_evenement)
WHERE type_evenement = 'METEO' AND strip_accents(sous_type) IN ('Pluie legere', 'Pluie forte', 'Orage')
