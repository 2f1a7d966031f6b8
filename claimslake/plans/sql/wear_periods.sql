WITH readings AS (
  SELECT Customer_ID AS customer_id, Activity_Timestamp AS measured, max(Heart_Rate) FILTER (Heart_Rate > 0) AS rate,
         max(Total_Steps) FILTER (Total_Steps >= 0) AS steps
  FROM customer_stream WHERE Customer_ID IS NOT NULL GROUP BY 1, 2),
marked AS (SELECT *, measured - lag(measured) OVER (PARTITION BY customer_id ORDER BY measured) <= INTERVAL 1 HOUR AS follows FROM readings),
numbered AS (SELECT *, count(*) FILTER (follows IS NOT TRUE) OVER (PARTITION BY customer_id ORDER BY measured) AS period FROM marked)
SELECT customer_id, min(measured), max(measured), count(*), sum(steps), avg(rate) FROM numbered GROUP BY customer_id, period
