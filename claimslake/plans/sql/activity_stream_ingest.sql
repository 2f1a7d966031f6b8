SELECT Customer_ID AS customer_id, Activity_Timestamp AS activity_timestamp, EventProcessedUtcTime AS eventprocessedutctime,
       Heart_Rate AS heart_rate, Total_Steps AS total_steps, Calories AS calories
FROM customer_stream
