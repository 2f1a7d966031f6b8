WITH p AS (SELECT DISTINCT * FROM policies),
     pl AS (SELECT DISTINCT * FROM plans)
SELECT p.plan_id, CAST(round(avg(pl.daily_premium), 2) AS DOUBLE) AS avg_premium,
       CAST(round(avg(p.insurance_coverage), 2) AS DOUBLE) AS avg_insurance_coverage
FROM p JOIN pl ON p.plan_id = pl.plan_id GROUP BY p.plan_id ORDER BY avg_premium ASC NULLS FIRST, plan_id ASC
