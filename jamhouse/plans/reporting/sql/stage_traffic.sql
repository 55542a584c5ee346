-- The plausible facts.
SELECT
    id_fait, id_temps, id_lieu, id_vehicule, id_evenement, id_capteur,
    volume_vehicules,
    vitesse_moyenne_kmh::DOUBLE AS vitesse_moyenne_kmh,
    vitesse_libre_kmh::DOUBLE AS vitesse_libre_kmh,
    indice_congestion::DOUBLE AS indice_congestion,
    niveau_service,
    delai_supplementaire_min::DOUBLE AS delai_supplementaire_min,
    longueur_bouchon_km::DOUBLE AS longueur_bouchon_km,
    flag_incident,
    ts
FROM ${ranged_facts}
WHERE indice_congestion > 0 AND least(vitesse_moyenne_kmh, volume_vehicules) >= 0
