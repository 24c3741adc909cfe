SELECT species_id, phenophase_id, date_trunc('week', observation_date)::DATE AS week_start,
    count(DISTINCT individual_id) AS n_plants,
    count(DISTINCT individual_id) FILTER (phenophase_status = 1) AS n_active,
    count(DISTINCT site_id) AS n_sites, n_active / n_plants AS share
FROM clean_observations
WHERE phenophase_status >= 0
GROUP BY species_id, phenophase_id, week_start
