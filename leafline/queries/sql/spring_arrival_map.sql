SELECT *, arrival_doy - avg(arrival_doy) OVER (PARTITION BY lat, lon) AS anomaly_days
FROM (
    SELECT lat, lon, year(time)::INT AS year, dayofyear(min(time) FILTER (gdd_sum >= 150))::INT AS arrival_doy,
        arg_min(n_days, time) FILTER (gdd_sum >= 150) AS n_days
    FROM growing_degree_days
    GROUP BY ALL
)
