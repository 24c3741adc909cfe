SELECT species_id, phenophase_id, count(*) AS n_onsets, avg(gdd_sum) AS gdd_mean, median(gdd_sum) AS gdd_median,
    stddev_samp(gdd_sum) AS gdd_stddev, avg(chill_days) AS chill_mean
FROM plant_onsets JOIN observation_weather USING (species_id, phenophase_id, observation_id)
WHERE gdd_sum IS NOT NULL
GROUP BY ALL
