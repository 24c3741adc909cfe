SELECT time + k::INT AS time, lat, lon, var, value + (next_value - value) * k / span AS value,
    (span - 1)::INT AS gap_days
FROM (
    SELECT *, unnest(range(1, span)) AS k
    FROM (
        SELECT time, lat, lon, var, v::DOUBLE AS value, lead(v::DOUBLE) OVER days AS next_value,
            lead(time) OVER days - time AS span
        FROM clean_weather UNPIVOT (v FOR var IN (tmax, tmin))
        WINDOW days AS (PARTITION BY lat, lon, var ORDER BY time)
    )
    WHERE span <= 8
)
