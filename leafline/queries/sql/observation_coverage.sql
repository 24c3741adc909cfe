SELECT level, species_id, phenophase_id, py, common_name, phenophase_name, n_observations, n_yes, n_sites, n_plants
FROM (
    SELECT CASE grouping(species_id, phenophase_id, py)
            WHEN 0 THEN 'season' WHEN 1 THEN 'phenophase' WHEN 3 THEN 'species' ELSE 'all' END AS level,
        species_id, phenophase_id, py, count(*) AS n_observations, count(*) FILTER (phenophase_status = 1) AS n_yes,
        count(DISTINCT site_id) AS n_sites, count(DISTINCT individual_id) AS n_plants
    FROM (SELECT *, (year(observation_date) + (month(observation_date) >= 6)::INT)::INT AS py FROM clean_observations)
    GROUP BY ROLLUP (species_id, phenophase_id, py)
)
LEFT JOIN first_species_entries USING (species_id)
LEFT JOIN (SELECT phenophase_id, min(phenophase_name) AS phenophase_name FROM phenophase_catalog GROUP BY ALL)
    USING (phenophase_id)
