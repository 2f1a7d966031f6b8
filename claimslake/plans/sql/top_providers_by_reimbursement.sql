WITH r AS (SELECT DISTINCT * FROM reimbursement),
     c AS (SELECT DISTINCT * FROM claims),
     v AS (SELECT DISTINCT * FROM provider)
SELECT v.provider_name, CAST(sum(r.amount_approved) AS DECIMAL(38,2)) AS total_reimbursement
FROM r JOIN c ON r.claim_number = c.claim_number JOIN v ON c.provider_id = v.provider_id
GROUP BY v.provider_name
ORDER BY total_reimbursement DESC NULLS LAST, provider_name ASC NULLS LAST LIMIT 10
