SELECT species_id, phenophase_id, individual_id, year(observation_date)::INT AS year, observation_id, site_id,
    latitude, longitude, observation_date AS onset_date, day_of_year::INT AS onset_doy,
    max(observation_date) FILTER (phenophase_status = 1) OVER plant AS last_yes_date,
    max(observation_date) FILTER (phenophase_status = 0)
        OVER (plant ORDER BY day_of_year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_no_date
FROM clean_observations
WINDOW plant AS (PARTITION BY species_id, phenophase_id, individual_id, year(observation_date))
QUALIFY phenophase_status = 1
    AND row_number() OVER (plant ORDER BY phenophase_status DESC, observation_date, observation_id) = 1
