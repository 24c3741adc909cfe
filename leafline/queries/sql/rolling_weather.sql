SELECT time, lat, lon, avg(mean) OVER week AS tmean_7, avg(mean) OVER month AS tmean_30, min(tmin) OVER week AS tmin_7,
    sum(ppt::DOUBLE) OVER month AS ppt_30, count(ppt) OVER month AS n_ppt_30
FROM weather_days
WINDOW week AS (PARTITION BY lat, lon ORDER BY time RANGE INTERVAL 6 DAYS PRECEDING),
    month AS (PARTITION BY lat, lon ORDER BY time RANGE INTERVAL 29 DAYS PRECEDING)
