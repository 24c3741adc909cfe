SELECT individual_id, species_id, site_id, count(*) AS n_observations, min(observation_date) AS first_date,
    max(observation_date) AS last_date,
    row_number() OVER (PARTITION BY individual_id ORDER BY count(*) DESC, species_id, site_id) = 1 AS is_main
FROM clean_observations
GROUP BY individual_id, species_id, site_id
QUALIFY count(*) OVER (PARTITION BY individual_id) > 1
