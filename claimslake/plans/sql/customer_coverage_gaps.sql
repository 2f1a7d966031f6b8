WITH days AS (
  SELECT DISTINCT Customer_ID AS customer_id,
         unnest(generate_series(Policy_Start_Date, Policy_End_Date, INTERVAL 1 DAY))::DATE AS day
  FROM policies WHERE Customer_ID IS NOT NULL AND Policy_Start_Date <= Policy_End_Date)
SELECT customer_id, (day + 1)::DATE AS gap_start, (next - 1)::DATE AS gap_end, (next - day - 1)::INT AS gap_days
FROM (SELECT *, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next FROM days)
WHERE next > day + 1
