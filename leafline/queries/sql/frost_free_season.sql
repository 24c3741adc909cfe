SELECT lat, lon, year, last_spring_frost, first_autumn_frost,
    (first_autumn_frost - last_spring_frost - 1)::INT AS n_days,
    (n_days - count(tmin) FILTER (time > last_spring_frost AND time < first_autumn_frost))::INT AS n_unmeasured
FROM (
    SELECT *, year(time)::INT AS year,
        max(time) FILTER (tmin <= 0 AND month(time) < 8) OVER cell_year AS last_spring_frost,
        min(time) FILTER (tmin <= 0 AND month(time) >= 8) OVER cell_year AS first_autumn_frost
    FROM clean_weather
    WHERE tmin IS NOT NULL
    WINDOW cell_year AS (PARTITION BY lat, lon, year(time))
)
GROUP BY lat, lon, year, last_spring_frost, first_autumn_frost
