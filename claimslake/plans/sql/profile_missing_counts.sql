SELECT 'agents' AS table_name, 'Agent_ID' AS column_name, count(*) FILTER (WHERE Agent_ID IS NULL OR Agent_ID IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM agents
UNION ALL
SELECT 'agents' AS table_name, 'Name' AS column_name, count(*) FILTER (WHERE Name IS NULL OR Name IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM agents
UNION ALL
SELECT 'agents' AS table_name, 'Agent_Email' AS column_name, count(*) FILTER (WHERE Agent_Email IS NULL OR Agent_Email IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM agents
UNION ALL
SELECT 'agents' AS table_name, 'Phone' AS column_name, count(*) FILTER (WHERE Phone IS NULL OR Phone IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM agents
UNION ALL
SELECT 'subscribers' AS table_name, 'Sub_ID' AS column_name, count(*) FILTER (WHERE Sub_ID IS NULL OR Sub_ID IN ('', 'na', 'n/a', 'N/A', 'NA', '?', '-')) AS missing_count FROM subscribers
UNION ALL
SELECT 'subscribers' AS table_name, 'Name' AS column_name, count(*) FILTER (WHERE Name IS NULL OR Name IN ('', 'na', 'n/a', 'N/A', 'NA', '?', '-')) AS missing_count FROM subscribers
UNION ALL
SELECT 'subscribers' AS table_name, 'Sub_Type' AS column_name, count(*) FILTER (WHERE Sub_Type IS NULL OR Sub_Type IN ('', 'na', 'n/a', 'N/A', 'NA', '?', '-')) AS missing_count FROM subscribers
UNION ALL
SELECT 'subscribers' AS table_name, 'Mail' AS column_name, count(*) FILTER (WHERE Mail IS NULL OR Mail IN ('', 'na', 'n/a', 'N/A', 'NA', '?', '-')) AS missing_count FROM subscribers
UNION ALL
SELECT 'subscribers' AS table_name, 'Phone' AS column_name, count(*) FILTER (WHERE Phone IS NULL OR Phone IN ('', 'na', 'n/a', 'N/A', 'NA', '?', '-')) AS missing_count FROM subscribers
UNION ALL
SELECT 'customers' AS table_name, 'Customer_ID' AS column_name, count(*) FILTER (WHERE Customer_ID IS NULL OR Customer_ID IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'Customer_Name' AS column_name, count(*) FILTER (WHERE Customer_Name IS NULL OR Customer_Name IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'Agent_ID' AS column_name, count(*) FILTER (WHERE Agent_ID IS NULL OR Agent_ID IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'Sub_ID' AS column_name, count(*) FILTER (WHERE Sub_ID IS NULL OR Sub_ID IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'Sex' AS column_name, count(*) FILTER (WHERE Sex IS NULL OR Sex IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'Birthdate' AS column_name, count(*) FILTER (WHERE Birthdate IS NULL) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'Family_Members' AS column_name, count(*) FILTER (WHERE Family_Members IS NULL) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'Customers_Email' AS column_name, count(*) FILTER (WHERE Customers_Email IS NULL OR Customers_Email IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'Phone' AS column_name, count(*) FILTER (WHERE Phone IS NULL OR Phone IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM customers
UNION ALL
SELECT 'policies' AS table_name, 'Policy_Number' AS column_name, count(*) FILTER (WHERE Policy_Number IS NULL OR Policy_Number IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'Customer_ID' AS column_name, count(*) FILTER (WHERE Customer_ID IS NULL OR Customer_ID IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'Plan_ID' AS column_name, count(*) FILTER (WHERE Plan_ID IS NULL OR Plan_ID IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'Policy_Start_Date' AS column_name, count(*) FILTER (WHERE Policy_Start_Date IS NULL) AS missing_count FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'Policy_End_Date' AS column_name, count(*) FILTER (WHERE Policy_End_Date IS NULL) AS missing_count FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'Daily_Premium' AS column_name, count(*) FILTER (WHERE Daily_Premium IS NULL) AS missing_count FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'Insurance_Coverage' AS column_name, count(*) FILTER (WHERE Insurance_Coverage IS NULL) AS missing_count FROM policies
UNION ALL
SELECT 'payments' AS table_name, 'Payment_ID' AS column_name, count(*) FILTER (WHERE Payment_ID IS NULL OR Payment_ID IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'Policy_Number' AS column_name, count(*) FILTER (WHERE Policy_Number IS NULL OR Policy_Number IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'Transaction_Date' AS column_name, count(*) FILTER (WHERE Transaction_Date IS NULL) AS missing_count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'Paid_Amount' AS column_name, count(*) FILTER (WHERE Paid_Amount IS NULL OR Paid_Amount IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM payments
UNION ALL
SELECT 'provider' AS table_name, 'Provider_ID' AS column_name, count(*) FILTER (WHERE Provider_ID IS NULL OR Provider_ID IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM provider
UNION ALL
SELECT 'provider' AS table_name, 'Provider_Name' AS column_name, count(*) FILTER (WHERE Provider_Name IS NULL OR Provider_Name IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM provider
UNION ALL
SELECT 'provider' AS table_name, 'Phone' AS column_name, count(*) FILTER (WHERE Phone IS NULL OR Phone IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM provider
UNION ALL
SELECT 'claims' AS table_name, 'Claim_Number' AS column_name, count(*) FILTER (WHERE Claim_Number IS NULL OR Claim_Number IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'Policy_Number' AS column_name, count(*) FILTER (WHERE Policy_Number IS NULL OR Policy_Number IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'Provider_ID' AS column_name, count(*) FILTER (WHERE Provider_ID IS NULL OR Provider_ID IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'Claim_Date' AS column_name, count(*) FILTER (WHERE Claim_Date IS NULL) AS missing_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'Treatment' AS column_name, count(*) FILTER (WHERE Treatment IS NULL OR Treatment IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'Amount_Claimed' AS column_name, count(*) FILTER (WHERE Amount_Claimed IS NULL) AS missing_count FROM claims
UNION ALL
SELECT 'reimbursement' AS table_name, 'Claim_Number' AS column_name, count(*) FILTER (WHERE Claim_Number IS NULL OR Claim_Number IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM reimbursement
UNION ALL
SELECT 'reimbursement' AS table_name, 'Reimbursement_Date' AS column_name, count(*) FILTER (WHERE Reimbursement_Date IS NULL) AS missing_count FROM reimbursement
UNION ALL
SELECT 'reimbursement' AS table_name, 'Amount_Approved' AS column_name, count(*) FILTER (WHERE Amount_Approved IS NULL) AS missing_count FROM reimbursement
UNION ALL
SELECT 'rejected_claims' AS table_name, 'Rejection_ID' AS column_name, count(*) FILTER (WHERE Rejection_ID IS NULL OR Rejection_ID IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM rejected_claims
UNION ALL
SELECT 'rejected_claims' AS table_name, 'Claim_Number' AS column_name, count(*) FILTER (WHERE Claim_Number IS NULL OR Claim_Number IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM rejected_claims
UNION ALL
SELECT 'rejected_claims' AS table_name, 'Rejection_Date' AS column_name, count(*) FILTER (WHERE Rejection_Date IS NULL) AS missing_count FROM rejected_claims
UNION ALL
SELECT 'rejected_claims' AS table_name, 'Reason' AS column_name, count(*) FILTER (WHERE Reason IS NULL OR Reason IN ('', 'na', 'n/a', 'N/A', 'NA', '?')) AS missing_count FROM rejected_claims
