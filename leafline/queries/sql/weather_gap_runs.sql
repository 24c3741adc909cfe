SELECT tile, var, date + 1 AS gap_start, next - 1 AS gap_end, next - date - 1 AS n_days
FROM (
    SELECT *, lead(date) OVER (PARTITION BY tile, var ORDER BY date) AS next
    FROM readable_grids
    WHERE resolution = '4km' AND var IN ('ppt', 'tmax', 'tmin')
)
WHERE next - date > 1
