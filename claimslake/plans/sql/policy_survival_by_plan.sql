WITH runs AS (
  SELECT Plan_ID AS plan_id, min(Policy_Start_Date) AS first, max(Policy_End_Date) AS last FROM policies
  WHERE Policy_Number IS NOT NULL AND Policy_Start_Date <= Policy_End_Date AND Policy_Start_Date <= DATE '2023-12-31'
  GROUP BY Plan_ID, Policy_Number),
lengths AS (SELECT plan_id, least(last, DATE '2023-12-31') - first AS days, last <= DATE '2023-12-31' AS ended FROM runs),
steps AS (
  SELECT e.plan_id, e.days, count(*) AS at_risk, count(*) FILTER (l.ended AND l.days = e.days) AS ended
  FROM (SELECT DISTINCT plan_id, days FROM lengths WHERE ended) e
  JOIN lengths l ON l.plan_id IS NOT DISTINCT FROM e.plan_id AND l.days >= e.days GROUP BY ALL)
SELECT a.plan_id, a.days, a.at_risk, a.ended, product(1 - b.ended / b.at_risk)
FROM steps a JOIN steps b ON a.plan_id IS NOT DISTINCT FROM b.plan_id AND b.days <= a.days GROUP BY ALL
