WITH sums AS (
    SELECT i, j, time, base_temp,
        sum(greatest(mean - base_temp, 0)) OVER (PARTITION BY i, j, year(time), base_temp ORDER BY time) AS heat
    FROM (SELECT *, unnest([0, 5, 10]) AS base_temp FROM weather_days WHERE mean IS NOT NULL)
), predictions AS (
    SELECT i, j, year(time) AS year, base_temp, threshold,
        coalesce(min(dayofyear(time)) FILTER (heat >= threshold), 366) AS doy
    FROM (SELECT *, unnest(generate_series(25, 1500, 25))::INT AS threshold FROM sums)
    GROUP BY ALL
)
SELECT species_id, phenophase_id, count(*) AS n_onsets, base_temp, threshold, avg(abs(doy - onset_doy)) AS mae_days
FROM placed_onsets
JOIN observation_weather USING (species_id, phenophase_id, observation_id)
JOIN predictions USING (i, j, year)
WHERE gdd_sum IS NOT NULL
GROUP BY species_id, phenophase_id, base_temp, threshold
QUALIFY row_number() OVER (
    PARTITION BY species_id, phenophase_id ORDER BY sum(abs(doy - onset_doy)), base_temp, threshold) = 1
