-- Registered sites with their position in double precision.
SELECT site_id, latitude::DOUBLE AS y, longitude::DOUBLE AS x, n_observations FROM site_register
