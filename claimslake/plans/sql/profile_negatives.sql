SELECT 'reimbursement' AS table_name, Claim_Number AS claim_number, Amount_Approved AS amount FROM reimbursement WHERE Amount_Approved < 0
UNION ALL SELECT 'claims', Claim_Number, Amount_Claimed FROM claims WHERE Amount_Claimed < 0
