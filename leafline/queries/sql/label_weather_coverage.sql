SELECT species_id, phenophase_id, (year(observation_date) + (month(observation_date) >= 6)::INT)::INT AS py,
    count(*) AS n_observations, count(*) FILTER (o.lat IS NULL) AS n_off_grid,
    count(ppt + tmax + tmin) AS n_day_complete,
    count(*) FILTER (n_days = dayofyear(observation_date)) AS n_year_complete
FROM observation_weather o
LEFT JOIN clean_weather w ON w.lat = o.lat AND w.lon = o.lon AND w.time = o.observation_date
GROUP BY 1, 2, 3
