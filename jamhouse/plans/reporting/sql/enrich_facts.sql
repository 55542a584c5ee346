-- The facts of active places with their calendar, place and event attributes.
SELECT
    id_fait, ts, date_complete, nom_jour, heure, tranche_horaire, est_heure_pointe, est_weekend, saison,
    nom_segment, quartier, arrondissement, axe_principal, type_route, est_axe_critique,
    sous_type AS condition_meteo,
    impact_trafic,
    volume_vehicules,
    vitesse_moyenne_kmh::DOUBLE AS vitesse_moyenne_kmh,
    vitesse_libre_kmh::DOUBLE AS vitesse_libre_kmh,
    indice_congestion::DOUBLE AS indice_congestion,
    niveau_service,
    delai_supplementaire_min::DOUBLE AS delai_supplementaire_min,
    longueur_bouchon_km::DOUBLE AS longueur_bouchon_km,
    flag_incident,
    ['Fluide', 'Bon', 'Chargé', 'Instable', 'Saturé', 'Bloqué'][
        1 + len([bound FOR bound IN [1.11, 1.43, 2, 2.5, 4] IF fact.indice_congestion >= bound])
    ] AS libelle_congestion
FROM ${timed_facts} AS fact
JOIN dim_lieu USING (id_lieu)
JOIN dim_evenement USING (id_evenement)
WHERE est_actif
