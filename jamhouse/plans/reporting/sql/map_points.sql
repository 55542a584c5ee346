-- One marker per measured position and name.
SELECT
    nom_segment, quartier, arrondissement, axe_principal, type_route,
    round(latitude_centre, 6)::DOUBLE AS lat,
    round(longitude_centre, 6)::DOUBLE AS lon,
    round(sum(indice_congestion) * 10000 / (count(*) * 10)) / 1000 AS congestion_moy,
    round(sum(vitesse_moyenne_kmh) * 100 / (count(*) * 10)) / 10 AS vitesse_moy,
    count(*) AS nb_mesures,
    CASE
        WHEN congestion_moy < 1.11 THEN 'A' WHEN congestion_moy < 1.43 THEN 'B'
        WHEN congestion_moy < 2 THEN 'C' WHEN congestion_moy < 2.5 THEN 'D'
        WHEN congestion_moy < 4 THEN 'E' WHEN congestion_moy >= 4 THEN 'F'
    END AS niveau_service,
    CASE
        WHEN congestion_moy < 1.2 THEN 'Fluide' WHEN congestion_moy < 1.5 THEN 'Chargé'
        WHEN congestion_moy < 2 THEN 'Instable' ELSE 'Saturé'
    END AS severite
FROM fait_trafic
JOIN dim_lieu USING (id_lieu)
WHERE latitude_centre + longitude_centre IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, latitude_centre, longitude_centre
