SELECT time, lat, lon, greatest(mean - 5, 0) AS gdd, sum(gdd) OVER so_far AS gdd_sum, count(*) OVER so_far AS n_days
FROM weather_days
WHERE mean IS NOT NULL
WINDOW so_far AS (PARTITION BY lat, lon, year(time) ORDER BY time)
