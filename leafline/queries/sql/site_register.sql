WITH positions AS (
    SELECT site_id, latitude, longitude, count(*) OVER (PARTITION BY site_id) AS n_positions
    FROM clean_observations
    GROUP BY site_id, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, latitude, longitude) = 1
), counts AS (
    SELECT site_id, count(*) AS n_observations, count(DISTINCT individual_id) AS n_plants,
        count(DISTINCT observation_date) AS n_visits, min(observation_date) AS first_date,
        max(observation_date) AS last_date
    FROM clean_observations
    GROUP BY site_id
), gaps AS (
    SELECT site_id,
        observation_date - lag(observation_date) OVER (PARTITION BY site_id ORDER BY observation_date) AS gap
    FROM (SELECT DISTINCT site_id, observation_date FROM clean_observations)
)
SELECT * FROM positions JOIN counts USING (site_id)
JOIN (SELECT site_id, median(gap::DOUBLE) AS median_gap_days FROM gaps GROUP BY site_id) USING (site_id)
