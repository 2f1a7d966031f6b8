WITH a AS (SELECT DISTINCT * FROM agents),
     cu AS (SELECT DISTINCT * FROM customers),
     p AS (SELECT DISTINCT * FROM policies),
     c AS (SELECT DISTINCT * FROM claims)
SELECT a.name, a.agent_id, count(*) AS claim_count, CAST(sum(c.amount_claimed) AS DECIMAL(38,2)) AS total_claim_amount
FROM a JOIN cu ON a.agent_id = cu.agent_id JOIN p ON cu.customer_id = p.customer_id JOIN c ON p.policy_number = c.policy_number
WHERE a.agent_id = 'AGENT_0009' GROUP BY a.name, a.agent_id
