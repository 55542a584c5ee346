-- The least-squares line of speed against density for every measured place, or why there is none.
WITH usable AS (
    FROM ${first_facts} WHERE vitesse_moyenne_kmh >= 0 AND densite_vehicules_km >= 0
),
lines AS (
    SELECT
        id_lieu,
        count(*) AS nb_mesures,
        max(densite_vehicules_km)::DOUBLE AS densite_max_mesuree,
        covar_pop(vitesse_moyenne_kmh, densite_vehicules_km) / nullif(var_pop(densite_vehicules_km), 0) AS slope,
        avg(vitesse_moyenne_kmh) - slope * avg(densite_vehicules_km) AS intercept,
        corr(vitesse_moyenne_kmh, densite_vehicules_km) ^ 2 AS explained,
        nb_mesures >= 30 AND slope < 0 AS fits
    FROM usable
    GROUP BY id_lieu
)
SELECT
    id_lieu,
    coalesce(nb_mesures, 0) AS nb_mesures,
    densite_max_mesuree,
    if(fits, intercept, NULL) AS vitesse_a_vide_kmh,
    -vitesse_a_vide_kmh / slope AS densite_de_blocage,
    vitesse_a_vide_kmh * densite_de_blocage / 4 AS debit_max_h,
    if(fits, explained, NULL) AS r2,
    CASE
        WHEN coalesce(nb_mesures, 0) < 30 THEN 'trop_peu_de_mesures'
        WHEN fits IS NOT TRUE THEN 'sans_ralentissement'
        WHEN densite_de_blocage > 4 * densite_max_mesuree THEN 'extrapolee'
        ELSE 'ajustee'
    END AS statut
FROM (SELECT DISTINCT id_lieu FROM fait_trafic)
LEFT JOIN lines USING (id_lieu)
