-- The ten most congested roads.
SELECT row_number() OVER (ORDER BY indice_cong_moyen DESC, axe_principal, quartier, arrondissement)::INT AS rang, *
FROM ${displayed_roads}
QUALIFY rang <= 10
