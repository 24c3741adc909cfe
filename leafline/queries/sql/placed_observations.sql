-- Clean observations with their place on the 4km lattice.
SELECT *, floor(24 * latitude::DOUBLE)::INT AS i, floor(24 * longitude::DOUBLE)::INT AS j FROM clean_observations
