WITH r AS (SELECT DISTINCT * FROM reimbursement),
     c AS (SELECT DISTINCT * FROM claims),
     abt AS (SELECT c.treatment, count(c.treatment) AS claims_approved FROM r JOIN c ON r.claim_number = c.claim_number GROUP BY c.treatment)
SELECT * FROM abt
