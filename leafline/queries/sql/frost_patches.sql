WITH RECURSIVE frost AS (
    SELECT * FROM clean_weather WHERE tmin <= 0
), reached(time, first_lat, first_lon, lat, lon, tmin) AS (
    SELECT time, lat, lon, lat, lon, tmin FROM frost
    UNION
    SELECT r.time, first_lat, first_lon, f.lat, f.lon, f.tmin
    FROM reached r
    JOIN adjacent_cells USING (lat, lon)
    JOIN frost f ON f.time = r.time AND f.lat = next_lat AND f.lon = next_lon
)
SELECT time, first_lat AS lat, first_lon AS lon, count(*) AS n_cells, min(tmin) AS lowest_tmin
FROM reached r
GROUP BY time, first_lat, first_lon
HAVING min([r.lat, r.lon]) = [first_lat, first_lon]
