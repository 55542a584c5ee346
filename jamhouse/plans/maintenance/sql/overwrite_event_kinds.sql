-- Each kind of event under its lowest id, with its newest values and the facts that it absorbs.
WITH counted AS (
    SELECT
        *,
        min(id_evenement) OVER (PARTITION BY type_evenement, sous_type) AS survivor,
        (SELECT count(*) FROM fait_trafic AS fact WHERE fact.id_evenement = event.id_evenement) AS facts
    FROM dim_evenement AS event
)
SELECT
    survivor AS id_evenement,
    type_evenement,
    sous_type,
    nom_evenement,
    impact_trafic,
    coefficient_impact::DOUBLE AS coefficient_impact,
    count(*) OVER kind AS nb_lignes,
    (sum(facts) OVER kind)::BIGINT AS nb_faits,
    (sum(if(counted.id_evenement = survivor, 0, facts)) OVER kind)::BIGINT AS nb_repointes
FROM counted
WINDOW kind AS (PARTITION BY survivor)
QUALIFY row_number() OVER (kind ORDER BY date_chargement DESC, counted.id_evenement DESC) = 1
