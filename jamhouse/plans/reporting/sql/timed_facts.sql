-- The facts joined to the calendar.
SELECT *, date_heure AS ts FROM fait_trafic JOIN ${load_time_dimension} USING (id_temps)
