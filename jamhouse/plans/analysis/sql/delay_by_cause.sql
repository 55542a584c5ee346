-- Vehicle-hours of delay by district and cause.
SELECT
    quartier,
    CASE
        WHEN flag_incident THEN 'incident'
        WHEN est_evenement_normal IS NOT FALSE THEN 'recurrent'
        WHEN type_evenement != 'METEO' THEN 'evenement'
        WHEN strip_accents(sous_type) IN ('Ensoleille', 'Nuageux') THEN 'recurrent'
        ELSE 'meteo'
    END AS cause,
    sum(volume_vehicules * delai_supplementaire_min) / 60 AS heures_perdues,
    100 * heures_perdues / nullif(sum(heures_perdues) OVER (PARTITION BY quartier), 0) AS pct_du_quartier
FROM ${first_facts}
JOIN dim_lieu USING (id_lieu)
LEFT JOIN dim_evenement USING (id_evenement)
WHERE least(volume_vehicules, delai_supplementaire_min) >= 0
GROUP BY 1, 2
