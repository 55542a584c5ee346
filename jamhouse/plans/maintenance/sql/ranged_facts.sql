-- The facts with their time and the first day of their 7-day range.
SELECT
    *,
    strptime(id_temps::VARCHAR, '%Y%m%d%H%M') AS ts,
    time_bucket(INTERVAL 7 DAYS, ts::DATE, DATE '1970-01-01') AS range_start
FROM fait_trafic
