WITH RECURSIVE reached(origin, site_id) AS (
    SELECT site_id, site_id FROM site_points
    UNION
    SELECT origin, neighbour_id FROM reached JOIN site_distances USING (site_id) WHERE distance_km <= 1
)
SELECT origin AS site_id, min(site_id) AS cluster_id, count(*) AS n_sites, sum(n_observations)::BIGINT AS n_observations
FROM reached JOIN site_points USING (site_id)
GROUP BY origin
