-- The indexed files whose arrays are there and fit together.
SELECT i.*, landed_at, lat, lon, band1
FROM index_weather i JOIN grid_files USING (path)
WHERE len(band1) = len(lat) * len(lon)
