SELECT lat, lon, min(time) AS start_date, max(time) AS end_date, count(*) AS n_days, max(tmax) AS tmax_peak
FROM (
    SELECT *, time - row_number() OVER (PARTITION BY lat, lon ORDER BY time)::INT AS spell
    FROM clean_weather
    WHERE ppt < 1
)
GROUP BY lat, lon, spell
HAVING count(*) >= 10
