SELECT lat, lon, py, count(mean) AS n_days, avg(mean) AS tmean, count(*) FILTER (mean < 5) AS chill_days,
    sum(ppt::DOUBLE) AS ppt_total, count(*) FILTER (tmin <= 0) AS frost_days,
    min(time) FILTER (tmin <= 0) AS first_frost, max(time) FILTER (tmin <= 0) AS last_frost
FROM weather_days
GROUP BY ALL
