WITH pay AS (SELECT CASE WHEN payment_id = '?' THEN NULL ELSE payment_id END AS payment_id, CASE WHEN policy_number = '?' THEN NULL ELSE policy_number END AS policy_number, transaction_date, TRY_CAST(CASE WHEN paid_amount = '?' THEN NULL ELSE paid_amount END AS DECIMAL(18,2)) AS paid_amount FROM payments)
SELECT transaction_date, paid_amount FROM pay WHERE policy_number = 'Policy-00033' ORDER BY transaction_date ASC NULLS LAST
