SELECT 'customers' AS table_name, Customers_Email AS email FROM customers WHERE CASE WHEN regexp_extract(Customers_Email, '@([\p{L}\p{N}_.\-]+)', 1) = '' OR Customers_Email IS NULL THEN 'Invalid Email' ELSE regexp_extract(Customers_Email, '@([\p{L}\p{N}_.\-]+)', 1) END = 'Invalid Email'
UNION ALL SELECT 'agents', Agent_Email FROM agents WHERE CASE WHEN regexp_extract(Agent_Email, '@([\p{L}\p{N}_.\-]+)', 1) = '' OR Agent_Email IS NULL THEN 'Invalid Email' ELSE regexp_extract(Agent_Email, '@([\p{L}\p{N}_.\-]+)', 1) END = 'Invalid Email'
