-- All ordered pairs of land cells that share an edge.
WITH land AS (SELECT DISTINCT i, j, lat, lon FROM weather_days)
SELECT a.lat, a.lon, b.lat AS next_lat, b.lon AS next_lon
FROM land a JOIN land b ON abs(a.i - b.i) + abs(a.j - b.j) = 1
