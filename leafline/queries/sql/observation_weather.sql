WITH measures AS (
    SELECT i, j, day AS observation_date,
        sum(greatest(mean - 5, 0)) FILTER (year(time) = year(day) AND mean IS NOT NULL) AS gdd_sum,
        count(mean) FILTER (year(time) = year(day)) AS n_days,
        count(*) FILTER (mean < 5 AND time >= make_date(year(day) - (month(day) < 6)::INT, 6, 1)) AS chill_days,
        avg(mean) FILTER (day - time < 7) AS tmean_7,
        sum(ppt::DOUBLE) FILTER (day - time < 30) AS ppt_30
    FROM (SELECT DISTINCT i, j, observation_date AS day FROM placed_observations) JOIN weather_days USING (i, j)
    WHERE day - time BETWEEN 0 AND 366
    GROUP BY ALL
)
SELECT species_id, phenophase_id, observation_id, observation_date, phenophase_status, lat, lon, gdd_sum,
    coalesce(n_days, 0) AS n_days, coalesce(chill_days, 0) AS chill_days, tmean_7, ppt_30
FROM placed_observations
LEFT JOIN (SELECT DISTINCT i, j, lat, lon FROM weather_days) USING (i, j)
LEFT JOIN measures USING (i, j, observation_date)
