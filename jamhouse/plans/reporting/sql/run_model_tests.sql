-- The nine model tests.
WITH outcomes AS (
    SELECT 'stg_trafic' AS model_name, count(*) AS nb_rows, unnest([
        ('id_fait', 'unique', count(*) FILTER (copies > 1)),
        ('id_fait', 'not_null', count(*) - count(id_fait)),
        ('indice_congestion', 'not_null', count(*) - count(indice_congestion)),
        ('niveau_service', 'not_null', count(*) - count(niveau_service)),
        ('niveau_service', 'accepted_values', count(*) FILTER (NOT regexp_full_match(niveau_service, '[A-F]')))
    ]) AS outcome
    FROM (SELECT *, count(id_fait) OVER (PARTITION BY id_fait) AS copies FROM ${stage_traffic})
    UNION ALL
    SELECT 'fait_trafic_enrichi', count(*), unnest([
        ('id_fait', 'unique', count(*) FILTER (copies > 1)),
        ('id_fait', 'not_null', count(*) - count(id_fait)),
        ('quartier', 'not_null', count(*) - count(quartier)),
        (
            'libelle_congestion',
            'accepted_values',
            count(*) FILTER (libelle_congestion NOT IN ('Fluide', 'Bon', 'Chargé', 'Instable', 'Saturé', 'Bloqué'))
        )
    ])
    FROM (SELECT *, count(id_fait) OVER (PARTITION BY id_fait) AS copies FROM ${enrich_facts})
)
SELECT
    model_name,
    outcome[1] AS column_name,
    outcome[2] AS test_name,
    nb_rows,
    outcome[3] AS nb_failures,
    nb_failures = 0 AS passed
FROM outcomes
