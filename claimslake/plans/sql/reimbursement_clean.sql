SELECT DISTINCT claim_number, reimbursement_date, amount_approved FROM reimbursement
