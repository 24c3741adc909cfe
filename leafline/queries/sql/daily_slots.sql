SELECT DISTINCT tile, coalesce(resolution, '4km') AS resolution, day::DATE AS date, var
FROM weather_requests,
    unnest(coalesce(variables, ['ppt', 'tmax', 'tmin'])) AS v(var),
    unnest(generate_series(make_date(start_year, 1, 1), make_date(end_year, 12, 31), INTERVAL 1 DAY)) AS d(day)
WHERE var IS NOT NULL
