SELECT resolution, date AS time, lat[k // len(lon) + 1] AS lat, lon[k % len(lon) + 1] AS lon, var,
    IF(isnan(band1[k + 1]), NULL, band1[k + 1]) AS value
FROM (SELECT *, unnest(range(len(band1))) AS k FROM readable_grids) g
QUALIFY row_number() OVER (
    PARTITION BY resolution, date, var, g.lat[k // len(g.lon) + 1], g.lon[k % len(g.lon) + 1]
    ORDER BY landed_at DESC, path DESC) = 1
