-- The valid readings that arrived within a week of being measured.
SELECT * FROM ${valid_readings} WHERE received_at BETWEEN date_heure AND date_heure + INTERVAL 7 DAYS
