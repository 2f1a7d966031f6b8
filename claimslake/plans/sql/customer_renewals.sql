WITH p AS (SELECT DISTINCT * FROM policies),
     ren AS (SELECT customer_id, count(policy_number) AS total_policy_renewals FROM p GROUP BY 1)
SELECT * FROM ren
