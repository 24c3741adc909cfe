-- Clean weather with each day's mean temperature and each cell's place on the lattice.
SELECT *, (tmax::DOUBLE + tmin::DOUBLE) / 2 AS mean, floor(24 * lat)::INT AS i, floor(24 * lon)::INT AS j
FROM clean_weather
