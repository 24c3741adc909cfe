SELECT time, lat, lon, max(value) FILTER (var = 'ppt') AS ppt, max(value) FILTER (var = 'tmax') AS tmax,
    max(value) FILTER (var = 'tmin') AS tmin, (year(time) + (month(time) >= 6)::INT)::INT AS py
FROM label_grid_cells
WHERE resolution = '4km' AND var IN ('ppt', 'tmax', 'tmin')
GROUP BY time, lat, lon
