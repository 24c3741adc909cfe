SELECT lat, lon, year(time)::INT AS year, sum(gdd) AS gdd_total, count(*) AS n_days, max(time) AS last_date
FROM growing_degree_days
GROUP BY ALL
