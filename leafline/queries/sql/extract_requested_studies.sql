WITH last_copies AS (
    SELECT request_id, record.*
    FROM (SELECT DISTINCT *, unnest(generate_series(start_year, end_year)) AS year FROM observation_requests)
    JOIN checked_file_records record USING (tile, species_id)
    WHERE src_file = year || '.json' AND phenophase_id IS NOT NULL
        AND species_id IN (SELECT species_id FROM species_catalog)
    QUALIFY row_number() OVER (PARTITION BY request_id, phenophase_id, identity ORDER BY year DESC, src_pos DESC) = 1
), kept AS (
    SELECT request_id, species_id, phenophase_id, observation_id, site_id, latitude::FLOAT AS latitude,
        longitude::FLOAT AS longitude, individual_id, observation_date, day_of_year::SMALLINT AS day_of_year,
        phenophase_status::TINYINT AS phenophase_status
    FROM last_copies
    WHERE broken = []
)
SELECT kept.*, ppt, tmax, tmin
FROM kept LEFT JOIN weather_cube ON time = observation_date
    AND floor(24 * lat) = floor(24 * latitude::DOUBLE) AND floor(24 * lon) = floor(24 * longitude::DOUBLE)
