WITH pl AS (SELECT DISTINCT * FROM plans)
SELECT * FROM pl WHERE plan_id = 'PLAN-0008'
