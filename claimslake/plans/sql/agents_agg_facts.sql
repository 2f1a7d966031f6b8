WITH cu AS (SELECT DISTINCT * FROM customers),
     p AS (SELECT DISTINCT * FROM policies),
     ms AS (SELECT cu.agent_id, CAST(month(p.policy_start_date) AS INTEGER) AS start_month, count(p.policy_number) AS policies_sold FROM cu JOIN p ON cu.customer_id = p.customer_id GROUP BY 1, 2),
     ap AS (SELECT cu.agent_id, CAST(sum(p.daily_premium) AS DECIMAL(38,2)) AS total_premium_collected FROM cu JOIN p ON cu.customer_id = p.customer_id GROUP BY 1),
     ar AS (SELECT cu.agent_id, count(*) AS number_of_renewing_customers FROM cu JOIN p ON cu.customer_id = p.customer_id WHERE p.policy_start_date IS NOT NULL GROUP BY 1)
SELECT ap.agent_id, ap.total_premium_collected, ar.number_of_renewing_customers, ms.start_month, ms.policies_sold
FROM ap LEFT JOIN ar ON ap.agent_id = ar.agent_id LEFT JOIN ms ON ap.agent_id = ms.agent_id
