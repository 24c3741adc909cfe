SELECT species_id, phenophase_id, year(observation_date)::INT AS year, floor(latitude)::INT AS lat_band,
    min(observation_date) AS first_date, first(site_id ORDER BY observation_date, site_id) AS site_id
FROM checked_records
WHERE broken = [] AND phenophase_status = 1 AND phenophase_id IS NOT NULL
GROUP BY ALL
