-- Each species' first catalog entry.
SELECT * FROM species_catalog QUALIFY row_number() OVER (PARTITION BY species_id ORDER BY entry_pos) = 1
