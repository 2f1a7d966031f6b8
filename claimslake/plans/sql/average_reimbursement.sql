WITH r AS (SELECT DISTINCT * FROM reimbursement)
SELECT CAST(sum(amount_approved) AS DOUBLE) / count(amount_approved) AS average_reimbursed_amount FROM r
