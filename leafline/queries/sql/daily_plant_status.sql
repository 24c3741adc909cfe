SELECT species_id, phenophase_id, individual_id, observation_date, count(*) FILTER (phenophase_status = 1) AS n_yes,
    count(*) FILTER (phenophase_status = 0) AS n_no, count(*) FILTER (phenophase_status = -1) AS n_unsure,
    IF(n_yes = n_no, -1, (n_yes > n_no)::INT)::TINYINT AS status, n_yes * n_no > 0 AS conflict
FROM clean_observations
GROUP BY species_id, phenophase_id, individual_id, observation_date
