WITH p AS (SELECT DISTINCT * FROM policies),
     pay AS (SELECT CASE WHEN payment_id = '?' THEN NULL ELSE payment_id END AS payment_id, CASE WHEN policy_number = '?' THEN NULL ELSE policy_number END AS policy_number, transaction_date, TRY_CAST(CASE WHEN paid_amount = '?' THEN NULL ELSE paid_amount END AS DECIMAL(18,2)) AS paid_amount FROM payments),
     g AS (SELECT pay.policy_number, sum(pay.paid_amount) AS paid, sum(p.daily_premium) AS due FROM pay JOIN p ON pay.policy_number = p.policy_number GROUP BY 1)
SELECT CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE paid >= due) / count(*) END AS fully_paid_percentage FROM g
