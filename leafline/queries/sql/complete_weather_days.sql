SELECT tile, resolution, date, min(arrival) AS first_at, max(arrival) AS complete_at
FROM (SELECT tile, resolution, date, var, min(landed_at) AS arrival FROM readable_grids GROUP BY ALL)
WHERE var IN ('ppt', 'tmax', 'tmin')
GROUP BY ALL
HAVING count(*) = 3
