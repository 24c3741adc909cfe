WITH temperatures AS (
    SELECT time, lat, lon, i, j, var, value FROM weather_days UNPIVOT (value FOR var IN (tmax, tmin))
), around AS (
    SELECT *, i + north AS next_i, j + east AS next_j
    FROM temperatures, range(-1, 2) AS a(north), range(-1, 2) AS b(east)
    WHERE north != 0 OR east != 0
), differences AS (
    SELECT a.time, a.i, a.j, a.var, next_i, next_j, a.value::DOUBLE - b.value::DOUBLE AS difference
    FROM around a JOIN temperatures b ON a.time = b.time AND a.var = b.var AND next_i = b.i AND next_j = b.j
), usual AS (
    SELECT i, j, var, next_i, next_j, median(difference) AS usual FROM differences GROUP BY ALL
), excesses AS (
    SELECT time, lat, lon, var, value, count(difference) AS n_neighbours,
        min(difference - usual) AS min_excess, max(difference - usual) AS max_excess
    FROM temperatures LEFT JOIN (differences JOIN usual USING (i, j, var, next_i, next_j)) USING (time, i, j, var)
    GROUP BY ALL
)
SELECT *, CASE WHEN n_neighbours < 3 THEN 'unjudged' WHEN min_excess > 3 OR max_excess < -3 THEN 'spike' ELSE 'ok' END
    AS status
FROM excesses
