-- The versions that remain when reloads are merged into the row before them.
WITH compared AS (
    SELECT
        *,
        (axe_principal, type_route, nombre_voies, longueur_km)
            IS DISTINCT FROM lag((axe_principal, type_route, nombre_voies, longueur_km)) OVER history AS kept,
        last_value(date_fin_validite) OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS last_end,
        (SELECT count(*) FROM fait_trafic WHERE id_lieu = dim_lieu.id_lieu) AS facts
    FROM dim_lieu
    WINDOW history AS (PARTITION BY code_segment ORDER BY date_debut_validite, id_lieu)
),
merged AS (
    SELECT
        survivor AS id_lieu,
        count(*) - 1 AS nb_fusionnes,
        sum(facts)::BIGINT AS nb_faits,
        sum(if(kept, 0, facts))::BIGINT AS nb_repointes
    FROM (
        SELECT *, last_value(if(kept, id_lieu, NULL) IGNORE NULLS) OVER history AS survivor
        FROM compared
        WINDOW history AS (PARTITION BY code_segment ORDER BY date_debut_validite, id_lieu)
    )
    GROUP BY survivor
)
SELECT
    id_lieu,
    code_segment,
    row_number() OVER history::INTEGER AS version,
    date_debut_validite,
    coalesce(lead(date_debut_validite) OVER history, last_end) AS date_fin_validite,
    coalesce(lead(date_debut_validite) OVER history, last_end) IS NULL AS est_actif,
    nb_fusionnes,
    nb_faits,
    nb_repointes
FROM compared
JOIN merged USING (id_lieu)
WINDOW history AS (PARTITION BY code_segment ORDER BY date_debut_validite, id_lieu)
