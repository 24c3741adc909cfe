SELECT DISTINCT tile, species_id, year, make_date(year, 1, 1) AS start_date, make_date(year, 12, 31) AS end_date
FROM requested_years
WHERE NOT stored AND species_id IN (SELECT species_id FROM species_catalog)
