WITH days AS (
  SELECT DISTINCT p.Customer_ID AS c, Treatment AS t, Claim_Date AS d FROM claims JOIN policies p USING (Policy_Number)
  WHERE p.Customer_ID IS NOT NULL AND Claim_Date IS NOT NULL AND Treatment IS NOT NULL),
followed AS (
  SELECT DISTINCT c, t AS t1, NULL AS t2, NULL AS t3 FROM days
  UNION ALL SELECT DISTINCT a.c, a.t, b.t, NULL FROM days a JOIN days b ON b.c = a.c AND b.d > a.d
  UNION ALL SELECT DISTINCT a.c, a.t, b.t, e.t FROM days a JOIN days b ON b.c = a.c AND b.d > a.d
            JOIN days e ON e.c = b.c AND e.d > b.d)
SELECT t1, t2, t3, count(*), count(*) / (SELECT count(DISTINCT c) FROM days) AS share
FROM followed GROUP BY t1, t2, t3 HAVING share >= 0.1
