SELECT lat, lon, py, list(ppt ORDER BY time) AS ppt, list(tmax ORDER BY time) AS tmax, list(tmin ORDER BY time) AS tmin
FROM (
    SELECT *, unnest(generate_series(make_date(py - 1, 6, 1), make_date(py, 5, 31), INTERVAL 1 DAY))::DATE AS time
    FROM (SELECT DISTINCT lat, lon, py FROM weather_cube)
)
LEFT JOIN weather_cube USING (lat, lon, py, time)
GROUP BY lat, lon, py
