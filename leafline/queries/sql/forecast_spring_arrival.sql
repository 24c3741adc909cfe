WITH days AS (
    SELECT lat, lon, year(time)::INT AS of_year, dayofyear(time)::INT AS doy, gdd FROM growing_degree_days
), issued AS (
    SELECT lat, lon, of_year AS year, issue_doy, sum(gdd) AS gdd_so_far
    FROM days JOIN (VALUES (30), (60), (90)) AS _(issue_doy) ON doy <= issue_doy
    GROUP BY ALL
), scenarios AS (
    SELECT DISTINCT lat, lon, year, issue_doy, of_year AS other
    FROM issued JOIN days USING (lat, lon)
    WHERE of_year < year AND doy > issue_doy
), courses AS (
    SELECT scenarios.*, doy, sum(gdd) OVER (PARTITION BY lat, lon, year, issue_doy, other ORDER BY doy) AS total
    FROM scenarios JOIN days USING (lat, lon)
    WHERE of_year = IF(doy <= issue_doy, year, other)
), arrivals AS (
    SELECT lat, lon, year, issue_doy, other, min(doy) FILTER (total >= 150) AS doy FROM courses GROUP BY ALL
)
SELECT lat, lon, year, issue_doy, gdd_so_far, count(other) AS n_scenarios, count(doy) AS n_arrived,
    min(doy) AS earliest_doy, median(doy) AS median_doy, max(doy) AS latest_doy,
    median(doy) - min(arrival_doy) AS error_days
FROM issued LEFT JOIN arrivals USING (lat, lon, year, issue_doy) LEFT JOIN spring_arrival_map USING (lat, lon, year)
GROUP BY ALL
