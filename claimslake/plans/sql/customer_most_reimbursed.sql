WITH cu AS (SELECT DISTINCT * FROM customers),
     p AS (SELECT DISTINCT * FROM policies),
     c AS (SELECT DISTINCT * FROM claims),
     r AS (SELECT DISTINCT * FROM reimbursement)
SELECT cu.customer_id, cu.customer_name, CAST(sum(r.amount_approved) AS DECIMAL(38,2)) AS total_reimbursement_amount
FROM cu JOIN p ON cu.customer_id = p.customer_id JOIN c ON p.policy_number = c.policy_number JOIN r ON c.claim_number = r.claim_number
GROUP BY cu.customer_id, cu.customer_name
ORDER BY total_reimbursement_amount DESC NULLS LAST, customer_id ASC NULLS LAST, customer_name ASC NULLS LAST LIMIT 1
