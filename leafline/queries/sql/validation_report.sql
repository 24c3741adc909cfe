SELECT species_id, phenophase_id, issue, count(*) AS n
FROM (SELECT *, unnest(broken) AS rule FROM latest_copies) JOIN rule_labels USING (rule)
GROUP BY ALL
