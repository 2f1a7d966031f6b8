SELECT 'agents' AS table_name, count(*) AS total_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM agents)) AS distinct_count, count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM agents)) AS is_unique FROM agents
UNION ALL
SELECT 'subscribers' AS table_name, count(*) AS total_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM subscribers)) AS distinct_count, count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM subscribers)) AS is_unique FROM subscribers
UNION ALL
SELECT 'customers' AS table_name, count(*) AS total_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_count, count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS is_unique FROM customers
UNION ALL
SELECT 'plans' AS table_name, count(*) AS total_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM plans)) AS distinct_count, count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM plans)) AS is_unique FROM plans
UNION ALL
SELECT 'policies' AS table_name, count(*) AS total_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM policies)) AS distinct_count, count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM policies)) AS is_unique FROM policies
UNION ALL
SELECT 'payments' AS table_name, count(*) AS total_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS distinct_count, count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS is_unique FROM payments
UNION ALL
SELECT 'provider' AS table_name, count(*) AS total_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM provider)) AS distinct_count, count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM provider)) AS is_unique FROM provider
UNION ALL
SELECT 'claims' AS table_name, count(*) AS total_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM claims)) AS distinct_count, count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM claims)) AS is_unique FROM claims
UNION ALL
SELECT 'reimbursement' AS table_name, count(*) AS total_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM reimbursement)) AS distinct_count, count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM reimbursement)) AS is_unique FROM reimbursement
UNION ALL
SELECT 'rejected_claims' AS table_name, count(*) AS total_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM rejected_claims)) AS distinct_count, count(*) = (SELECT count(*) FROM (SELECT DISTINCT * FROM rejected_claims)) AS is_unique FROM rejected_claims
