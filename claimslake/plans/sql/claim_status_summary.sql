WITH c AS (SELECT DISTINCT * FROM claims),
     r AS (SELECT DISTINCT * FROM reimbursement),
     j AS (SELECT DISTINCT * FROM rejected_claims),
     labelled AS (
       SELECT c.claim_number, c.amount_claimed,
              EXISTS (SELECT 1 FROM r WHERE r.claim_number = c.claim_number) AS paid,
              EXISTS (SELECT 1 FROM j WHERE j.claim_number = c.claim_number) AS refused,
              (SELECT sum(r.amount_approved) FROM r WHERE r.claim_number = c.claim_number) AS approved
       FROM c)
SELECT CASE WHEN paid AND refused THEN 'reimbursed and rejected' WHEN paid THEN 'reimbursed'
            WHEN refused THEN 'rejected' ELSE 'pending' END AS status,
       count(*) AS claims, CAST(sum(amount_claimed) AS DECIMAL(38,2)) AS total_claimed,
       CAST(sum(approved) AS DECIMAL(38,2)) AS total_approved
FROM labelled GROUP BY 1
