SELECT 'agents_raw' AS table_name, count(*) AS row_count FROM agents
UNION ALL
SELECT 'subscribers_raw' AS table_name, count(*) AS row_count FROM subscribers
UNION ALL
SELECT 'customers_raw' AS table_name, count(*) AS row_count FROM customers
UNION ALL
SELECT 'plans_raw' AS table_name, count(*) AS row_count FROM plans
UNION ALL
SELECT 'policies_raw' AS table_name, count(*) AS row_count FROM policies
UNION ALL
SELECT 'payments_raw' AS table_name, count(*) AS row_count FROM payments
UNION ALL
SELECT 'provider_raw' AS table_name, count(*) AS row_count FROM provider
UNION ALL
SELECT 'claims_raw' AS table_name, count(*) AS row_count FROM claims
UNION ALL
SELECT 'reimbursement_raw' AS table_name, count(*) AS row_count FROM reimbursement
UNION ALL
SELECT 'rejected_claims_raw' AS table_name, count(*) AS row_count FROM rejected_claims
