-- Each fact with each rule that it breaks.
SELECT id_fait, rule[1] AS rule_name, batch_id
FROM (
    SELECT id_fait, batch_id, unnest([
        ('volume', volume_vehicules < 0),
        ('vitesse', vitesse_moyenne_kmh < 0),
        ('vitesse_libre', vitesse_libre_kmh <= 0),
        ('indice', indice_congestion <= 0),
        ('delai', delai_supplementaire_min < 0),
        ('niveau', NOT regexp_full_match(niveau_service, '[A-F]')),
        ('niveau_incoherent', regexp_full_match(niveau_service, '[A-F]') AND niveau_service != CASE
            WHEN indice_congestion < 1.11 THEN 'A' WHEN indice_congestion < 1.43 THEN 'B'
            WHEN indice_congestion < 2 THEN 'C' WHEN indice_congestion < 2.5 THEN 'D'
            WHEN indice_congestion < 4 THEN 'E' WHEN indice_congestion >= 4 THEN 'F'
        END),
        (
            'delai_incoherent',
            abs(delai_supplementaire_min - greatest(0, temps_parcours_min - temps_reference_min)) > 0.01
        )
    ]) AS rule
    FROM fait_trafic
)
WHERE rule[2]
