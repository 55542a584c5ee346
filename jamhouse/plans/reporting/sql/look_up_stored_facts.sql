-- The facts of one place, of one district, with an incident, and blocked in the rainy season, each by a full scan.
WITH shown AS (
    SELECT
        id_fait,
        ts,
        id_lieu,
        volume_vehicules,
        vitesse_moyenne_kmh::DOUBLE AS vitesse_moyenne_kmh,
        indice_congestion::DOUBLE AS indice_congestion,
        niveau_service,
        flag_incident
    FROM ${ranged_facts}
),
first_district AS (
    SELECT id_lieu
    FROM dim_lieu
    WHERE quartier = (SELECT min(quartier) FROM dim_lieu SEMI JOIN fait_trafic USING (id_lieu))
)
SELECT 'lieu' AS request_name, * FROM shown WHERE id_lieu = (SELECT arg_max(id_lieu, id_fait) FROM shown)
UNION ALL
SELECT 'quartier', * FROM shown SEMI JOIN first_district USING (id_lieu)
UNION ALL
SELECT 'incidents', * FROM shown WHERE flag_incident
UNION ALL
SELECT 'bloques', * FROM shown WHERE niveau_service = 'F' AND ts >= '2024-07-01' AND ts < '2024-11-01'
