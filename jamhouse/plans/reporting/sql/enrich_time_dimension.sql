-- Every slot with its category and its number of facts.
SELECT
    id_temps,
    date_heure,
    est_weekend,
    est_heure_pointe,
    if(
        est_weekend,
        if(est_heure_pointe, 'Pointe weekend', 'Weekend creux'),
        if(est_heure_pointe, 'Pointe semaine', 'Semaine creuse')
    ) AS categorie_temporelle,
    count(id_fait) AS nb_faits
FROM ${load_time_dimension}
LEFT JOIN fait_trafic USING (id_temps)
GROUP BY ALL
