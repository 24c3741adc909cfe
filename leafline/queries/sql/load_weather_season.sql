SELECT * EXCLUDE (py), ((dense_rank() OVER (ORDER BY time) - 1) // 30)::INT AS chunk
FROM weather_cube
WHERE py = 2021
