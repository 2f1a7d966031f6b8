WITH c AS (SELECT DISTINCT * FROM claims),
     r AS (SELECT DISTINCT * FROM reimbursement),
     j AS (SELECT DISTINCT * FROM rejected_claims),
     profit AS (SELECT k.provider_id, CAST(sum(CASE WHEN r.amount_approved IS NULL THEN 0 ELSE k.amount_claimed - r.amount_approved END) AS DECIMAL(38,2)) AS total_profit FROM c AS k LEFT JOIN r ON k.claim_number = r.claim_number WHERE NOT EXISTS (SELECT 1 FROM j WHERE j.claim_number = k.claim_number) GROUP BY k.provider_id),
     settle AS (SELECT c.provider_id, avg(CASE WHEN j.reason IS NULL THEN (CASE WHEN r.amount_approved IS NULL THEN 0 ELSE r.reimbursement_date - c.claim_date END) END) AS average_settlement_time, count(*) FILTER (WHERE j.reason IS NULL AND r.amount_approved IS NOT NULL) AS total_reimburse_claims FROM c LEFT JOIN r ON c.claim_number = r.claim_number LEFT JOIN j ON c.claim_number = j.claim_number GROUP BY c.provider_id),
     rej AS (SELECT c.provider_id, count(j.reason) AS total_rejected_claims FROM c JOIN j ON c.claim_number = j.claim_number GROUP BY c.provider_id)
SELECT profit.provider_id, profit.total_profit, settle.average_settlement_time, settle.total_reimburse_claims, rej.total_rejected_claims
FROM profit JOIN settle ON profit.provider_id = settle.provider_id JOIN rej ON profit.provider_id = rej.provider_id
