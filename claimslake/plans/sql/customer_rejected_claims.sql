WITH c AS (SELECT DISTINCT * FROM claims),
     p AS (SELECT DISTINCT * FROM policies),
     j AS (SELECT DISTINCT * FROM rejected_claims),
     crj AS (SELECT p.customer_id, count(p.customer_id) AS total_claims_rejected FROM c JOIN p ON c.policy_number = p.policy_number JOIN j ON c.claim_number = j.claim_number GROUP BY 1)
SELECT * FROM crj
