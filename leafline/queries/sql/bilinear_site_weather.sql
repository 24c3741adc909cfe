WITH weights AS (
    SELECT site_id, lat, lon, (1 - 24 * abs(lat - y)) * (1 - 24 * abs(lon - x)) AS weight
    FROM site_points
    JOIN (SELECT DISTINCT lat, lon FROM clean_weather) ON 24 * abs(lat - y) < 1 AND 24 * abs(lon - x) < 1
    WHERE weight >= 1e-9
)
SELECT site_id, time AS observation_date, weighted_avg(ppt::DOUBLE, weight) AS ppt,
    weighted_avg(tmax::DOUBLE, weight) AS tmax, weighted_avg(tmin::DOUBLE, weight) AS tmin
FROM (SELECT DISTINCT site_id, observation_date AS time FROM clean_observations)
LEFT JOIN weights USING (site_id)
LEFT JOIN clean_weather USING (time, lat, lon)
GROUP BY site_id, time
