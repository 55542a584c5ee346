-- The districts of active places.
SELECT quartier, row_number() OVER (ORDER BY quartier)::INT AS rang FROM dim_lieu WHERE est_actif GROUP BY quartier
