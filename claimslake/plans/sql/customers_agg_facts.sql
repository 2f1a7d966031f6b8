WITH c AS (SELECT DISTINCT * FROM claims),
     p AS (SELECT DISTINCT * FROM policies),
     r AS (SELECT DISTINCT * FROM reimbursement),
     j AS (SELECT DISTINCT * FROM rejected_claims),
     ren AS (SELECT customer_id, count(policy_number) AS total_policy_renewals FROM p GROUP BY 1),
     qtr AS (SELECT p.customer_id, quarter(c.claim_date) AS qt, count(*) AS n, sum(p.daily_premium) AS prem, count(c.claim_number) AS numbered, count(*) FILTER (WHERE c.amount_claimed > p.insurance_coverage) AS invalid FROM c JOIN p ON c.policy_number = p.policy_number GROUP BY 1, 2),
     freq AS (SELECT customer_id, avg(n) AS average_claim_frequency FROM qtr GROUP BY 1),
     prat AS (SELECT customer_id, avg(CASE WHEN numbered = 0 THEN NULL ELSE CAST(prem AS DOUBLE) / numbered END) AS quarterly_avg_ratio FROM qtr GROUP BY 1),
     inv AS (SELECT customer_id, CAST(sum(invalid) AS BIGINT) AS invalid_claims FROM qtr GROUP BY 1),
     sd AS (SELECT p.customer_id, avg(r.reimbursement_date - c.claim_date) AS average_settlement_days, CAST(sum(r.amount_approved) AS DOUBLE) / NULLIF(CAST(sum(c.amount_claimed) AS DOUBLE), 0) AS reimbursement_to_claim_ratio FROM c JOIN p ON c.policy_number = p.policy_number JOIN r ON c.claim_number = r.claim_number GROUP BY 1),
     crj AS (SELECT p.customer_id, count(p.customer_id) AS total_claims_rejected FROM c JOIN p ON c.policy_number = p.policy_number JOIN j ON c.claim_number = j.claim_number GROUP BY 1)
SELECT ren.customer_id, ren.total_policy_renewals, freq.average_claim_frequency, prat.quarterly_avg_ratio,
       sd.average_settlement_days, sd.reimbursement_to_claim_ratio, crj.total_claims_rejected, inv.invalid_claims
FROM ren LEFT JOIN freq ON ren.customer_id = freq.customer_id LEFT JOIN prat ON ren.customer_id = prat.customer_id
LEFT JOIN sd ON ren.customer_id = sd.customer_id LEFT JOIN crj ON ren.customer_id = crj.customer_id
LEFT JOIN inv ON ren.customer_id = inv.customer_id
