SELECT *, tmean - avg(tmean) OVER same AS tmean_anomaly, ppt_daily - avg(ppt_daily) OVER same AS ppt_anomaly
FROM (
    SELECT lat, lon, date_trunc('month', time)::DATE AS month_start, avg(mean) AS tmean, avg(ppt::DOUBLE) AS ppt_daily
    FROM weather_days
    GROUP BY ALL
)
WINDOW same AS (PARTITION BY lat, lon, month(month_start))
