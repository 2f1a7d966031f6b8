SELECT 'agents' AS table_name, CAST(Agent_ID AS VARCHAR) AS record_id FROM agents WHERE lower(regexp_replace(Agent_ID, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Name, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Agent_Email, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Phone, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?')
UNION ALL
SELECT 'subscribers' AS table_name, CAST(Sub_ID AS VARCHAR) AS record_id FROM subscribers WHERE lower(regexp_replace(Sub_ID, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Name, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Sub_Type, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Mail, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Phone, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?')
UNION ALL
SELECT 'customers' AS table_name, CAST(Customer_ID AS VARCHAR) AS record_id FROM customers WHERE lower(regexp_replace(Customer_ID, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Customer_Name, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Agent_ID, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Sub_ID, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Sex, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Customers_Email, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Phone, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?')
UNION ALL
SELECT 'plans' AS table_name, CAST(Plan_ID AS VARCHAR) AS record_id FROM plans WHERE lower(regexp_replace(Plan_ID, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Inpatient_Care, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Outpatient_Care, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Prescription_Drugs, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Mental_Health_Care, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Dental_Care, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Vision_Care, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Payment_Type, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?')
UNION ALL
SELECT 'policies' AS table_name, CAST(Policy_Number AS VARCHAR) AS record_id FROM policies WHERE lower(regexp_replace(Policy_Number, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Customer_ID, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Plan_ID, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?')
UNION ALL
SELECT 'payments' AS table_name, CAST(Payment_ID AS VARCHAR) AS record_id FROM payments WHERE lower(regexp_replace(Payment_ID, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Policy_Number, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Paid_Amount, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?')
UNION ALL
SELECT 'provider' AS table_name, CAST(Provider_ID AS VARCHAR) AS record_id FROM provider WHERE lower(regexp_replace(Provider_ID, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Provider_Name, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Phone, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?')
UNION ALL
SELECT 'claims' AS table_name, CAST(Claim_Number AS VARCHAR) AS record_id FROM claims WHERE lower(regexp_replace(Claim_Number, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Policy_Number, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Provider_ID, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Treatment, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?')
UNION ALL
SELECT 'reimbursement' AS table_name, CAST(Claim_Number AS VARCHAR) AS record_id FROM reimbursement WHERE lower(regexp_replace(Claim_Number, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?')
UNION ALL
SELECT 'rejected_claims' AS table_name, CAST(Rejection_ID AS VARCHAR) AS record_id FROM rejected_claims WHERE lower(regexp_replace(Rejection_ID, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Claim_Number, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?') OR lower(regexp_replace(Reason, '^\s+|\s+$', '', 'g')) IN ('null', 'n/a', 'na', '?')
