SELECT * FROM (
    SELECT * REPLACE (IF(tmin > tmax, NULL, tmax) AS tmax, IF(tmin > tmax, NULL, tmin) AS tmin)
    FROM (
        SELECT * REPLACE (
            IF(ppt BETWEEN 0 AND 750, ppt, NULL) AS ppt,
            IF(tmax BETWEEN -60 AND 60, tmax, NULL) AS tmax,
            IF(tmin BETWEEN -60 AND 60, tmin, NULL) AS tmin)
        FROM weather_cube
    )
)
WHERE coalesce(ppt, tmax, tmin) IS NOT NULL
