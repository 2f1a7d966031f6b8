WITH readings AS (
  SELECT Customer_ID AS customer_id, Activity_Timestamp::DATE AS day, max(Heart_Rate) FILTER (Heart_Rate > 0) AS rate,
         max(Total_Steps) FILTER (Total_Steps >= 0) AS steps
  FROM customer_stream WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID, Activity_Timestamp),
usual AS (SELECT customer_id, sum(steps) / count(DISTINCT day) AS usual FROM readings GROUP BY 1),
made AS (
  SELECT DISTINCT p.Customer_ID AS customer_id, Claim_Number, Claim_Date, Treatment FROM claims
  JOIN policies p USING (Policy_Number) WHERE Claim_Number IS NOT NULL AND Claim_Date IS NOT NULL)
SELECT customer_id, Claim_Number, Claim_Date, Treatment, count(DISTINCT day), sum(steps) / count(DISTINCT day),
       avg(rate), any_value(usual)
FROM made JOIN readings USING (customer_id) JOIN usual USING (customer_id)
WHERE day BETWEEN Claim_Date - 30 AND Claim_Date - 1 GROUP BY 1, 2, 3, 4
