SELECT time, floor(lat * 4) / 4 AS block_lat, floor(lon * 4) / 4 AS block_lon, count(*) AS n_cells,
    weighted_avg(ppt::DOUBLE, cos(radians(lat))) AS ppt, weighted_avg(tmax::DOUBLE, cos(radians(lat))) AS tmax,
    weighted_avg(tmin::DOUBLE, cos(radians(lat))) AS tmin
FROM clean_weather
GROUP BY time, block_lat, block_lon
