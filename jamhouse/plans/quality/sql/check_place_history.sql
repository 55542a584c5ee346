-- Each version of a place with each way in which it breaks its history.
SELECT id_lieu, code_segment, rule[1] AS problem
FROM (
    SELECT id_lieu, code_segment, unnest([
        ('overlap', lag(coalesce(date_fin_validite, DATE 'infinity')) OVER history > date_debut_validite),
        ('gap', lag(date_fin_validite) OVER history < date_debut_validite),
        ('version', version != lag(version::INT, 1, 0) OVER history + 1),
        ('flag', est_actif = (date_fin_validite IS NOT NULL)),
        (
            'several_active',
            est_actif AND bool_or(est_actif) OVER (history ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        ),
        ('backwards', date_fin_validite <= date_debut_validite)
    ]) AS rule
    FROM dim_lieu
    WINDOW history AS (PARTITION BY code_segment ORDER BY date_debut_validite, id_lieu)
)
WHERE rule[2]
