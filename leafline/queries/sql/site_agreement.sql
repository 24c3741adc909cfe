WITH verdicts AS (
    SELECT species_id, phenophase_id, date_trunc('week', observation_date) AS week, floor(latitude) AS y,
        floor(longitude) AS x, site_id, avg(phenophase_status) > 0.5 AS yes
    FROM clean_observations
    WHERE phenophase_status >= 0
    GROUP BY ALL
    HAVING avg(phenophase_status) != 0.5
), compared AS (
    SELECT own.*, avg(peer.yes::INT) > 0.5 AS peers_yes
    FROM verdicts own JOIN verdicts peer USING (species_id, phenophase_id, week, y, x)
    WHERE peer.site_id != own.site_id
    GROUP BY ALL
    HAVING count(*) >= 3 AND avg(peer.yes::INT) != 0.5
)
SELECT site_id, count(*) AS n_compared, count(*) FILTER (yes AND NOT peers_yes) AS n_lone_yes,
    count(*) FILTER (peers_yes AND NOT yes) AS n_lone_no, avg((yes = peers_yes)::INT) AS agreement
FROM compared
GROUP BY site_id
