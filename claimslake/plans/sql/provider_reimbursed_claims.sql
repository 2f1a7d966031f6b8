WITH c AS (SELECT DISTINCT * FROM claims),
     r AS (SELECT DISTINCT * FROM reimbursement),
     j AS (SELECT DISTINCT * FROM rejected_claims),
     settle AS (SELECT c.provider_id, avg(CASE WHEN j.reason IS NULL THEN (CASE WHEN r.amount_approved IS NULL THEN 0 ELSE r.reimbursement_date - c.claim_date END) END) AS average_settlement_time, count(*) FILTER (WHERE j.reason IS NULL AND r.amount_approved IS NOT NULL) AS total_reimburse_claims FROM c LEFT JOIN r ON c.claim_number = r.claim_number LEFT JOIN j ON c.claim_number = j.claim_number GROUP BY c.provider_id)
SELECT provider_id, total_reimburse_claims FROM settle
