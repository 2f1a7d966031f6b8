WITH a AS (SELECT DISTINCT * FROM agents),
     cu AS (SELECT DISTINCT * FROM customers),
     cpa AS (SELECT a.agent_id, a.name, count(*) AS count FROM a JOIN cu ON a.agent_id = cu.agent_id GROUP BY a.agent_id, a.name)
SELECT (SELECT name FROM cpa ORDER BY count DESC, agent_id ASC, name ASC LIMIT 1) AS best_agent,
       (SELECT name FROM cpa ORDER BY count ASC, agent_id ASC, name ASC LIMIT 1) AS worst_agent
