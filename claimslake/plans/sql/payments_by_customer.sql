WITH cu AS (SELECT DISTINCT * FROM customers),
     p AS (SELECT DISTINCT * FROM policies),
     pay AS (SELECT CASE WHEN payment_id = '?' THEN NULL ELSE payment_id END AS payment_id, CASE WHEN policy_number = '?' THEN NULL ELSE policy_number END AS policy_number, transaction_date, TRY_CAST(CASE WHEN paid_amount = '?' THEN NULL ELSE paid_amount END AS DECIMAL(18,2)) AS paid_amount FROM payments),
     pbc AS (SELECT cu.customer_id, cu.customer_name, CAST(sum(pay.paid_amount) AS DECIMAL(38,2)) AS total_payments FROM cu JOIN p ON cu.customer_id = p.customer_id JOIN pay ON p.policy_number = pay.policy_number GROUP BY cu.customer_id, cu.customer_name)
SELECT * FROM pbc ORDER BY total_payments ASC NULLS FIRST, customer_id ASC
