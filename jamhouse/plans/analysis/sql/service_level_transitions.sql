-- The level of service in one slot against that in the next.
WITH graded AS MATERIALIZED (
    SELECT
        id_lieu,
        ts,
        'ABCDEF'[1 + len([bound FOR bound IN [1.11, 1.43, 2, 2.5, 4] IF indice_congestion >= bound])] AS niveau
    FROM ${first_facts}
)
SELECT *, nb_passages / sum(nb_passages) OVER (PARTITION BY est_heure_pointe, niveau) AS probabilite
FROM (
    SELECT
        hour(present.ts) IN (6, 7, 8, 17, 18, 19) AS est_heure_pointe,
        present.niveau,
        later.niveau AS niveau_suivant,
        count(*) AS nb_passages
    FROM graded AS present
    JOIN graded AS later ON later.id_lieu = present.id_lieu AND later.ts = present.ts + INTERVAL 5 MINUTES
    GROUP BY ALL
)
