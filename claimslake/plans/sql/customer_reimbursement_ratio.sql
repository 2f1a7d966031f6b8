WITH c AS (SELECT DISTINCT * FROM claims),
     p AS (SELECT DISTINCT * FROM policies),
     r AS (SELECT DISTINCT * FROM reimbursement),
     sd AS (SELECT p.customer_id, avg(r.reimbursement_date - c.claim_date) AS average_settlement_days, CAST(sum(r.amount_approved) AS DOUBLE) / NULLIF(CAST(sum(c.amount_claimed) AS DOUBLE), 0) AS reimbursement_to_claim_ratio FROM c JOIN p ON c.policy_number = p.policy_number JOIN r ON c.claim_number = r.claim_number GROUP BY 1)
SELECT customer_id, reimbursement_to_claim_ratio FROM sd
