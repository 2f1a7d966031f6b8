WITH cu AS (SELECT DISTINCT * FROM customers),
     p AS (SELECT DISTINCT * FROM policies),
     c AS (SELECT DISTINCT * FROM claims)
SELECT cu.customer_id, cu.customer_name, count(c.claim_number) AS claim_count
FROM c LEFT JOIN p ON c.policy_number = p.policy_number LEFT JOIN cu ON p.customer_id = cu.customer_id
GROUP BY cu.customer_id, cu.customer_name
ORDER BY claim_count DESC, customer_id ASC NULLS LAST, customer_name ASC NULLS LAST LIMIT 1
