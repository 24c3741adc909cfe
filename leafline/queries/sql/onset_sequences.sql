WITH sequences AS (
    SELECT i, j, onset_date, list(ppt ORDER BY time) AS ppt, list(tmax ORDER BY time) AS tmax,
        list(tmin ORDER BY time) AS tmin
    FROM (SELECT DISTINCT i, j, onset_date, onset_date - unnest(range(90))::INT AS time FROM placed_onsets)
    LEFT JOIN weather_days USING (i, j, time)
    WHERE (i, j) IN (SELECT (i, j) FROM weather_days)
    GROUP BY ALL
)
SELECT species_id, phenophase_id, individual_id, year, onset_date, ppt, tmax, tmin
FROM placed_onsets LEFT JOIN sequences USING (i, j, onset_date)
