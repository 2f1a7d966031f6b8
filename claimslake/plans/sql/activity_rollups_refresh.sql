SELECT 'customer_stream_daily_agg_facts' AS table_name, count(*) AS row_count FROM (SELECT Customer_ID AS customer_id, avg(Heart_Rate) AS avg_heart_rate, CAST(sum(Total_Steps) AS BIGINT) AS total_steps,
       sum(Calories) AS total_calories_burned
FROM customer_stream GROUP BY Customer_ID, date_trunc('day', Activity_Timestamp))
UNION ALL
SELECT 'customer_stream_weekly_agg_facts', count(*) FROM (SELECT Customer_ID AS customer_id, avg(Heart_Rate) AS avg_heart_rate, CAST(sum(Total_Steps) AS BIGINT) AS total_steps,
       sum(Calories) AS total_calories_burned
FROM customer_stream GROUP BY Customer_ID, date_trunc('week', Activity_Timestamp))
