WITH cu AS (SELECT DISTINCT * FROM customers),
     p AS (SELECT DISTINCT * FROM policies),
     ms AS (SELECT cu.agent_id, CAST(month(p.policy_start_date) AS INTEGER) AS start_month, count(p.policy_number) AS policies_sold FROM cu JOIN p ON cu.customer_id = p.customer_id GROUP BY 1, 2)
SELECT * FROM ms
