WITH cu AS (SELECT DISTINCT * FROM customers),
     p AS (SELECT DISTINCT * FROM policies),
     ar AS (SELECT cu.agent_id, count(*) AS number_of_renewing_customers FROM cu JOIN p ON cu.customer_id = p.customer_id WHERE p.policy_start_date IS NOT NULL GROUP BY 1)
SELECT * FROM ar
