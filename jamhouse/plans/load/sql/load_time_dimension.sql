-- The calendar.
SELECT
    strftime(date_heure, '%Y%m%d%H%M')::BIGINT AS id_temps,
    date_heure::DATE AS date_complete,
    date_heure,
    year(date_heure)::INT AS annee,
    quarter(date_heure)::INT AS trimestre,
    month(date_heure)::INT AS mois,
    [
        'Janvier', 'Fevrier', 'Mars', 'Avril', 'Mai', 'Juin',
        'Juillet', 'Aout', 'Septembre', 'Octobre', 'Novembre', 'Decembre'
    ][mois] AS nom_mois,
    week(date_heure)::INT AS semaine_annee,
    day(date_heure)::INT AS jour_mois,
    (isodow(date_heure) - 1)::INT AS jour_semaine,
    ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][jour_semaine + 1] AS nom_jour,
    hour(date_heure)::INT AS heure,
    minute(date_heure)::INT AS minute,
    jour_semaine >= 5 AS est_weekend,
    nom_jour_ferie IS NOT NULL AS est_jour_ferie,
    nom_jour_ferie,
    CASE
        WHEN heure BETWEEN 6 AND 8 THEN 'Pointe matin (6h-9h)'
        WHEN heure BETWEEN 9 AND 16 THEN 'Journee (9h-17h)'
        WHEN heure BETWEEN 17 AND 19 THEN 'Pointe soir (17h-20h)'
        ELSE 'Nuit (20h-6h)'
    END AS tranche_horaire,
    tranche_horaire LIKE 'Pointe%' AS est_heure_pointe,
    CASE
        WHEN mois BETWEEN 4 AND 6 THEN 'Petite saison seche (Avr-Jun)'
        WHEN mois BETWEEN 7 AND 10 THEN 'Grande saison pluies (Jul-Oct)'
        ELSE 'Grande saison seche (Nov-Mar)'
    END AS saison
FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2027-01-01', INTERVAL 5 MINUTES) AS slots (date_heure)
LEFT JOIN (
    VALUES
        ('01-01', 'Jour de l''An'),
        ('02-11', 'Fete de la Jeunesse'),
        ('05-01', 'Fete du Travail'),
        ('05-20', 'Fete Nationale'),
        ('08-15', 'Assomption'),
        ('10-01', 'Fete de l''Unification'),
        ('12-25', 'Noel')
) AS holidays (month_day, nom_jour_ferie) ON month_day = strftime(date_heure, '%m-%d')
