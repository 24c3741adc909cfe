SELECT landed_date, issue, count(*) AS n, n_records
FROM (
    SELECT landed_at::DATE AS landed_date, count(*) OVER (PARTITION BY landed_at::DATE) AS n_records,
        unnest(broken) AS rule
    FROM checked_records
)
JOIN rule_labels USING (rule)
GROUP BY ALL
