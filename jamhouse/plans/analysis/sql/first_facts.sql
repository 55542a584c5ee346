-- The first fact of each place and slot.
SELECT * FROM ${ranged_facts} QUALIFY row_number() OVER (PARTITION BY id_lieu, id_temps ORDER BY id_fait) = 1
