WITH rows AS (
  SELECT a.Agent_ID AS agent, p.Plan_ID AS plan, year(p.Policy_Start_Date) AS y, p.Daily_Premium AS premium
  FROM (SELECT DISTINCT * FROM policies) p
  LEFT JOIN (SELECT DISTINCT Customer_ID, Agent_ID FROM customers) a USING (Customer_ID))
SELECT 'agent+plan+year', agent, plan, y, count(*), coalesce(sum(premium), 0) FROM rows GROUP BY 2, 3, 4
UNION ALL SELECT 'agent+plan', agent, plan, NULL, count(*), coalesce(sum(premium), 0) FROM rows GROUP BY 2, 3
UNION ALL SELECT 'agent+year', agent, NULL, y, count(*), coalesce(sum(premium), 0) FROM rows GROUP BY 2, 4
UNION ALL SELECT 'plan+year', NULL, plan, y, count(*), coalesce(sum(premium), 0) FROM rows GROUP BY 3, 4
UNION ALL SELECT 'agent', agent, NULL, NULL, count(*), coalesce(sum(premium), 0) FROM rows GROUP BY 2
UNION ALL SELECT 'plan', NULL, plan, NULL, count(*), coalesce(sum(premium), 0) FROM rows GROUP BY 3
UNION ALL SELECT 'year', NULL, NULL, y, count(*), coalesce(sum(premium), 0) FROM rows GROUP BY 4
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), coalesce(sum(premium), 0) FROM rows
