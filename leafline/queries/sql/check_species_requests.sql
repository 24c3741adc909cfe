SELECT r.request_id, r.species_id, entry_pos IS NOT NULL AS known, common_name,
    count(year) AS n_years, count(*) FILTER (stored) AS n_stored
FROM (SELECT DISTINCT * FROM observation_requests) r
LEFT JOIN first_species_entries USING (species_id)
LEFT JOIN requested_years USING (request_id)
GROUP BY ALL
