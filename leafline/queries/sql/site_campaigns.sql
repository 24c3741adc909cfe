WITH visits AS (
    SELECT site_id, observation_date AS day, count(*) AS n,
        day - lag(day) OVER (PARTITION BY site_id ORDER BY day) > 14 AS after_pause
    FROM checked_records
    WHERE broken = []
    GROUP BY site_id, day
)
SELECT site_id, min(day) AS start_date, max(day) AS end_date, sum(n)::BIGINT AS n_records
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY site_id ORDER BY day) AS campaign FROM visits)
GROUP BY site_id, campaign
