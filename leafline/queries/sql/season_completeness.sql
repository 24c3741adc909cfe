SELECT tile, resolution, py, var, count(date) AS n_files, count(DISTINCT date) AS n_days,
    make_date(py, 6, 1) - make_date(py - 1, 6, 1) - n_days AS n_missing,
    min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT tile, resolution, py, unnest(['ppt', 'tmax', 'tmin']) AS var FROM index_weather)
LEFT JOIN index_weather USING (tile, resolution, py, var)
GROUP BY tile, resolution, py, var
