-- The facts of the rainy season of 2024.
SELECT id_fait, ts, id_lieu, volume_vehicules, indice_congestion::DOUBLE AS indice_congestion, niveau_service
FROM ${ranged_facts}
WHERE ts >= TIMESTAMP '2024-07-01' AND ts < TIMESTAMP '2024-11-01'
