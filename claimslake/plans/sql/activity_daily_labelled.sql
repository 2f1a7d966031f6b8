SELECT Customer_ID AS customer_id, strftime(date_trunc('day', Activity_Timestamp), '%Y-%m-%d') AS date,
       avg(Heart_Rate) AS avg_heart_rate, CAST(sum(Total_Steps) AS BIGINT) AS total_steps,
       sum(Calories) AS total_calories_burned
FROM customer_stream GROUP BY 1, 2
