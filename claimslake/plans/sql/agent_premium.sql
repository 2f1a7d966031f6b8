WITH cu AS (SELECT DISTINCT * FROM customers),
     p AS (SELECT DISTINCT * FROM policies),
     ap AS (SELECT cu.agent_id, CAST(sum(p.daily_premium) AS DECIMAL(38,2)) AS total_premium_collected FROM cu JOIN p ON cu.customer_id = p.customer_id GROUP BY 1)
SELECT * FROM ap
