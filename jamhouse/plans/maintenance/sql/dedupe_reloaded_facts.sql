-- The first fact of each place and slot, and what is removed beside it.
SELECT
    id_temps,
    id_lieu,
    min(id_fait) AS id_fait,
    arg_min(volume_vehicules, id_fait) AS volume_vehicules,
    arg_min(indice_congestion, id_fait)::DOUBLE AS indice_congestion,
    count(*) - 1 AS nb_removed,
    count(DISTINCT (volume_vehicules, indice_congestion)) > 1 AS had_conflict
FROM fait_trafic
GROUP BY id_temps, id_lieu
