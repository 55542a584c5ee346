-- Facts of active places by road and hour.
WITH facts AS (
    SELECT *, count(*) OVER (
        PARTITION BY date_complete, heure, quartier, axe_principal, arrondissement, est_axe_critique, niveau_service
    ) AS at_level
    FROM ${timed_facts}
    JOIN dim_lieu USING (id_lieu)
    WHERE est_actif
)
SELECT
    date_complete, annee, mois, nom_mois, jour_semaine, nom_jour, heure, tranche_horaire, est_heure_pointe,
    est_weekend, quartier, axe_principal, arrondissement, est_axe_critique,
    count(*) AS nb_mesures,
    avg(vitesse_moyenne_kmh) AS vitesse_moy_kmh,
    avg(indice_congestion) AS indice_cong_moy,
    max(indice_congestion)::DOUBLE AS indice_cong_max,
    sum(volume_vehicules)::BIGINT AS volume_total,
    avg(longueur_bouchon_km) AS longueur_bouchon_moy,
    avg(delai_supplementaire_min) AS delai_moy_min,
    first(niveau_service ORDER BY at_level DESC, niveau_service) AS niveau_service_dominant,
    count(*) FILTER (flag_incident) AS nb_incidents
FROM facts
GROUP BY ALL
