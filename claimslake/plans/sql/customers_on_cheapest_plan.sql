WITH p AS (SELECT DISTINCT * FROM policies),
     pl AS (SELECT DISTINCT * FROM plans),
     cu AS (SELECT DISTINCT * FROM customers),
     k AS (SELECT p.customer_id, pl.daily_premium FROM p JOIN pl ON p.plan_id = pl.plan_id JOIN cu ON p.customer_id = cu.customer_id)
SELECT count(DISTINCT customer_id) AS num_customers FROM k WHERE daily_premium = (SELECT min(daily_premium) FROM k)
