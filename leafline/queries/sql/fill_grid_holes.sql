WITH RECURSIVE known(time, lat, lon, var, value, fill_round) USING KEY (time, lat, lon, var) AS (
    SELECT time, lat, lon, var, v::DOUBLE, 0 FROM clean_weather UNPIVOT (v FOR var IN (ppt, tmax, tmin))
    UNION ALL
    SELECT k.time, next_lat, next_lon, k.var, avg(k.value), max(k.fill_round) + 1
    FROM known k
    JOIN adjacent_cells USING (lat, lon)
    ANTI JOIN recurring.known done
        ON done.time = k.time AND done.var = k.var AND done.lat = next_lat AND done.lon = next_lon
    GROUP BY ALL
)
SELECT * FROM known WHERE fill_round > 0
