WITH c AS (SELECT DISTINCT * FROM claims),
     r AS (SELECT DISTINCT * FROM reimbursement),
     j AS (SELECT DISTINCT * FROM rejected_claims),
     profit AS (SELECT k.provider_id, CAST(sum(CASE WHEN r.amount_approved IS NULL THEN 0 ELSE k.amount_claimed - r.amount_approved END) AS DECIMAL(38,2)) AS total_profit FROM c AS k LEFT JOIN r ON k.claim_number = r.claim_number WHERE NOT EXISTS (SELECT 1 FROM j WHERE j.claim_number = k.claim_number) GROUP BY k.provider_id)
SELECT provider_id, total_profit FROM profit
