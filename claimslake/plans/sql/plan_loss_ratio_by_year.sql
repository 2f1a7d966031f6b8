WITH pol AS (SELECT DISTINCT policy_number, plan_id FROM policies WHERE policy_number IS NOT NULL),
     owner AS (SELECT DISTINCT c.claim_number, pol.plan_id FROM claims c LEFT JOIN pol ON pol.policy_number = c.policy_number WHERE c.claim_number IS NOT NULL),
     money AS (
       SELECT pol.plan_id, year(p.transaction_date) AS year, TRY_CAST(p.paid_amount AS DECIMAL(18,2)) AS paid, NULL::DECIMAL(18,2) AS approved
       FROM payments p LEFT JOIN pol ON pol.policy_number = p.policy_number
       UNION ALL
       SELECT owner.plan_id, year(r.reimbursement_date), NULL, r.amount_approved
       FROM (SELECT DISTINCT * FROM reimbursement) r LEFT JOIN owner ON owner.claim_number = r.claim_number)
SELECT plan_id, year, coalesce(sum(paid), 0) AS premiums_paid, coalesce(sum(approved), 0) AS approved,
       CAST(coalesce(sum(approved), 0) AS DOUBLE) / nullif(CAST(coalesce(sum(paid), 0) AS DOUBLE), 0) AS loss_ratio
FROM money GROUP BY plan_id, year
