SELECT Customer_ID, Activity_Timestamp, EventProcessedUtcTime, Heart_Rate, Total_Steps, Calories FROM customer_stream
