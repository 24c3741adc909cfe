WITH days AS (
    SELECT species_id, phenophase_id, individual_id, observation_date AS day, max(phenophase_status) AS status
    FROM clean_observations
    WHERE phenophase_status >= 0
    GROUP BY ALL
), ended AS (
    SELECT *, min(day) FILTER (status = 0)
        OVER (PARTITION BY species_id, phenophase_id, individual_id, year(day) ORDER BY day DESC) AS next_no_date
    FROM days
)
SELECT species_id, phenophase_id, individual_id, min(day) AS start_date, max(day) AS end_date,
    count(*) AS n_yes_days, next_no_date
FROM ended
WHERE status = 1
GROUP BY species_id, phenophase_id, individual_id, year(day), next_no_date
