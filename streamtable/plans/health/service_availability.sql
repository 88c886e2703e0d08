SELECT target, sampled_at::DATE AS sample_date,
       count(DISTINCT sampled_at) FILTER (reading = 1) AS n_up,
       count(DISTINCT sampled_at) FILTER (reading = 0) AS n_down,
       count(DISTINCT sampled_at) - n_up - n_down AS n_unknown,
       n_up / nullif(n_up + n_down, 0) AS up_share, up_share >= 0.99 AS sla_met
FROM metric_samples
WHERE metric = 'up'
GROUP BY target, sample_date
