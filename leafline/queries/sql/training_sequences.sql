WITH labels AS (
    SELECT i, j, observation_date, list(label ORDER BY label) AS labels
    FROM (
        SELECT i, j, observation_date, {
            species_id: species_id, phenophase_id: phenophase_id,
            n_yes: count(*) FILTER (phenophase_status = 1), n_no: count(*) FILTER (phenophase_status = 0)} AS label
        FROM placed_observations
        WHERE phenophase_status >= 0
        GROUP BY i, j, observation_date, species_id, phenophase_id
    )
    GROUP BY ALL
), sequences AS (
    SELECT i, j, observation_date, list(ppt ORDER BY time) AS ppt, list(tmax ORDER BY time) AS tmax,
        list(tmin ORDER BY time) AS tmin
    FROM (SELECT i, j, observation_date, observation_date - unnest(range(90))::INT AS time FROM labels)
    LEFT JOIN weather_days USING (i, j, time)
    GROUP BY ALL
)
SELECT lat, lon, observation_date, ppt, tmax, tmin, [label.species_id FOR label IN labels] AS species_ids,
    [label.phenophase_id FOR label IN labels] AS phenophase_ids, [label.n_yes FOR label IN labels] AS n_yes,
    [label.n_no FOR label IN labels] AS n_no
FROM labels
JOIN sequences USING (i, j, observation_date)
JOIN (SELECT DISTINCT i, j, lat, lon FROM weather_days) USING (i, j)
