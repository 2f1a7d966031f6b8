SELECT 'customers' AS table_name, Customer_ID AS record_id, 'Birthdate' AS column_name FROM customers WHERE Birthdate IS NULL
UNION ALL SELECT 'policies', Policy_Number, 'Policy_Start_Date' FROM policies WHERE Policy_Start_Date IS NULL
UNION ALL SELECT 'policies', Policy_Number, 'Policy_End_Date' FROM policies WHERE Policy_End_Date IS NULL
UNION ALL SELECT 'reimbursement', Claim_Number, 'Reimbursement_Date' FROM reimbursement WHERE Reimbursement_Date IS NULL
UNION ALL SELECT 'rejected_claims', Rejection_ID, 'Rejection_Date' FROM rejected_claims WHERE Rejection_Date IS NULL
UNION ALL SELECT 'claims', Claim_Number, 'Claim_Date' FROM claims WHERE Claim_Date IS NULL
