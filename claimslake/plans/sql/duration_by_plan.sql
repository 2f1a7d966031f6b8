WITH p AS (SELECT DISTINCT * FROM policies),
     pl AS (SELECT DISTINCT * FROM plans),
     dbp AS (SELECT pl.plan_id, CAST(round(CAST(sum(p.policy_end_date - p.policy_start_date) AS DECIMAL(30,0)) / CAST(count(p.policy_end_date - p.policy_start_date) AS DECIMAL(20,0)), 2) AS DOUBLE) AS avg_policy_duration_new FROM p LEFT JOIN pl ON p.plan_id = pl.plan_id GROUP BY pl.plan_id)
SELECT * FROM dbp
