SELECT species_id, phenophase_id, observation_id, site_id, latitude::FLOAT AS latitude,
    longitude::FLOAT AS longitude, individual_id, observation_date, day_of_year::SMALLINT AS day_of_year,
    phenophase_status::TINYINT AS phenophase_status
FROM latest_copies
WHERE broken = []
