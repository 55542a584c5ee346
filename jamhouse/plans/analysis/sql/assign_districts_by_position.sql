-- Every place without a district compared with every landmark.
WITH places AS (
    SELECT *, radians(latitude_centre) AS lat, radians(longitude_centre) AS lon FROM dim_lieu WHERE est_actif
),
distances AS (
    SELECT
        place.id_lieu,
        landmark.id_lieu AS id_voisin,
        2 * 6371 * asin(sqrt(least(1,
            sin((landmark.lat - place.lat) / 2) ^ 2
            + cos(place.lat) * cos(landmark.lat) * sin((landmark.lon - place.lon) / 2) ^ 2
        ))) AS km
    FROM places AS place, places AS landmark
    WHERE place.quartier = 'Ville' AND landmark.quartier != 'Ville'
        AND place.lat + place.lon + landmark.lat + landmark.lon IS NOT NULL
    QUALIFY km <= min(km) OVER (PARTITION BY place.id_lieu) + 1e-6
)
SELECT
    place.id_lieu,
    id_voisin,
    distance_km,
    coalesce(landmark.quartier, place.quartier) AS quartier,
    coalesce(landmark.arrondissement, place.arrondissement) AS arrondissement
FROM places AS place
LEFT JOIN (SELECT id_lieu, min(id_voisin) AS id_voisin, min(km) AS distance_km FROM distances GROUP BY ALL) USING (id_lieu)
LEFT JOIN places AS landmark ON landmark.id_lieu = id_voisin
WHERE place.quartier = 'Ville'
