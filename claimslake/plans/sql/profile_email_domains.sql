SELECT DISTINCT 'customers' AS table_name, CASE WHEN regexp_extract(Customers_Email, '@([\p{L}\p{N}_.\-]+)', 1) = '' OR Customers_Email IS NULL THEN 'Invalid Email' ELSE regexp_extract(Customers_Email, '@([\p{L}\p{N}_.\-]+)', 1) END AS domain FROM customers
UNION SELECT DISTINCT 'agents', CASE WHEN regexp_extract(Agent_Email, '@([\p{L}\p{N}_.\-]+)', 1) = '' OR Agent_Email IS NULL THEN 'Invalid Email' ELSE regexp_extract(Agent_Email, '@([\p{L}\p{N}_.\-]+)', 1) END FROM agents
