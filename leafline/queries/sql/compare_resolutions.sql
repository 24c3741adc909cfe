SELECT c.time, c.lat, c.lon, c.var, c.value AS coarse_value, count(*) AS n_fine, avg(f.value::DOUBLE) AS fine_mean,
    min(f.value) AS fine_min, max(f.value) AS fine_max
FROM label_grid_cells c
JOIN label_grid_cells f ON f.time = c.time AND f.var = c.var
    AND floor(24 * f.lat) = floor(24 * c.lat) AND floor(24 * f.lon) = floor(24 * c.lon)
WHERE c.resolution = '4km' AND f.resolution = '800m' AND c.value IS NOT NULL AND f.value IS NOT NULL
GROUP BY ALL
