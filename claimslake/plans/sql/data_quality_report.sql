WITH agents_s AS (SELECT DISTINCT * FROM agents),
     s AS (SELECT DISTINCT sub_id, name, sub_type, CASE WHEN mail = '-' THEN NULL ELSE mail END AS mail, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(phone, '[()\-\s]', '', 'g'), '\+91', '', 'g'), ',', '/', 'g'), '(\d{11})([^/])', '\1/\2', 'g'), '/(\d{8})/', '/022\1/', 'g') AS phone FROM subscribers),
     customers_s AS (SELECT DISTINCT * FROM customers),
     plans_s AS (SELECT DISTINCT * FROM plans),
     policies_s AS (SELECT DISTINCT * FROM policies),
     payments_s AS (SELECT CASE WHEN payment_id = '?' THEN NULL ELSE payment_id END AS payment_id, CASE WHEN policy_number = '?' THEN NULL ELSE policy_number END AS policy_number, transaction_date, TRY_CAST(CASE WHEN paid_amount = '?' THEN NULL ELSE paid_amount END AS DECIMAL(18,2)) AS paid_amount FROM payments),
     provider_s AS (SELECT DISTINCT * FROM provider),
     claims_s AS (SELECT DISTINCT * FROM claims),
     reimbursement_s AS (SELECT DISTINCT * FROM reimbursement),
     rejected_claims_s AS (SELECT DISTINCT * FROM rejected_claims)
SELECT 'agents' AS table_name, 'valid_agent' AS rule, count(*) FILTER (WHERE (agent_id IS NOT NULL)) AS passed, count(*) FILTER (WHERE NOT (agent_id IS NOT NULL)) AS failed, count(*) FILTER (WHERE (agent_id IS NOT NULL) IS NULL) AS unknown FROM agents_s
UNION ALL
SELECT 'agents' AS table_name, 'valid_phone' AS rule, count(*) FILTER (WHERE (length(phone) = 10)) AS passed, count(*) FILTER (WHERE NOT (length(phone) = 10)) AS failed, count(*) FILTER (WHERE (length(phone) = 10) IS NULL) AS unknown FROM agents_s
UNION ALL
SELECT 'subscribers' AS table_name, 'valid_subscriber' AS rule, count(*) FILTER (WHERE (sub_id IS NOT NULL)) AS passed, count(*) FILTER (WHERE NOT (sub_id IS NOT NULL)) AS failed, count(*) FILTER (WHERE (sub_id IS NOT NULL) IS NULL) AS unknown FROM s
UNION ALL
SELECT 'subscribers' AS table_name, 'valid_phone' AS rule, count(*) FILTER (WHERE (length(phone) = 10)) AS passed, count(*) FILTER (WHERE NOT (length(phone) = 10)) AS failed, count(*) FILTER (WHERE (length(phone) = 10) IS NULL) AS unknown FROM s
UNION ALL
SELECT 'customers' AS table_name, 'valid_customer' AS rule, count(*) FILTER (WHERE (customer_id IS NOT NULL)) AS passed, count(*) FILTER (WHERE NOT (customer_id IS NOT NULL)) AS failed, count(*) FILTER (WHERE (customer_id IS NOT NULL) IS NULL) AS unknown FROM customers_s
UNION ALL
SELECT 'customers' AS table_name, 'valid_phone' AS rule, count(*) FILTER (WHERE (length(phone) = 10)) AS passed, count(*) FILTER (WHERE NOT (length(phone) = 10)) AS failed, count(*) FILTER (WHERE (length(phone) = 10) IS NULL) AS unknown FROM customers_s
UNION ALL
SELECT 'customers' AS table_name, 'valid_family' AS rule, count(*) FILTER (WHERE (family_members >= 0)) AS passed, count(*) FILTER (WHERE NOT (family_members >= 0)) AS failed, count(*) FILTER (WHERE (family_members >= 0) IS NULL) AS unknown FROM customers_s
UNION ALL
SELECT 'plans' AS table_name, 'valid_plan_id' AS rule, count(*) FILTER (WHERE (plan_id IS NOT NULL)) AS passed, count(*) FILTER (WHERE NOT (plan_id IS NOT NULL)) AS failed, count(*) FILTER (WHERE (plan_id IS NOT NULL) IS NULL) AS unknown FROM plans_s
UNION ALL
SELECT 'plans' AS table_name, 'valid_deductible' AS rule, count(*) FILTER (WHERE (deductible > 0)) AS passed, count(*) FILTER (WHERE NOT (deductible > 0)) AS failed, count(*) FILTER (WHERE (deductible > 0) IS NULL) AS unknown FROM plans_s
UNION ALL
SELECT 'plans' AS table_name, 'valid_coinsurance' AS rule, count(*) FILTER (WHERE (coinsurance > 0)) AS passed, count(*) FILTER (WHERE NOT (coinsurance > 0)) AS failed, count(*) FILTER (WHERE (coinsurance > 0) IS NULL) AS unknown FROM plans_s
UNION ALL
SELECT 'plans' AS table_name, 'valid_out_of_pocket_maximum' AS rule, count(*) FILTER (WHERE (out_of_pocket_maximum > 0)) AS passed, count(*) FILTER (WHERE NOT (out_of_pocket_maximum > 0)) AS failed, count(*) FILTER (WHERE (out_of_pocket_maximum > 0) IS NULL) AS unknown FROM plans_s
UNION ALL
SELECT 'plans' AS table_name, 'valid_daily_premium' AS rule, count(*) FILTER (WHERE (daily_premium > 0)) AS passed, count(*) FILTER (WHERE NOT (daily_premium > 0)) AS failed, count(*) FILTER (WHERE (daily_premium > 0) IS NULL) AS unknown FROM plans_s
UNION ALL
SELECT 'policies' AS table_name, 'valid_policy' AS rule, count(*) FILTER (WHERE (policy_number IS NOT NULL AND policy_start_date <= policy_end_date)) AS passed, count(*) FILTER (WHERE NOT (policy_number IS NOT NULL AND policy_start_date <= policy_end_date)) AS failed, count(*) FILTER (WHERE (policy_number IS NOT NULL AND policy_start_date <= policy_end_date) IS NULL) AS unknown FROM policies_s
UNION ALL
SELECT 'policies' AS table_name, 'valid_daily_premium' AS rule, count(*) FILTER (WHERE (daily_premium > 0)) AS passed, count(*) FILTER (WHERE NOT (daily_premium > 0)) AS failed, count(*) FILTER (WHERE (daily_premium > 0) IS NULL) AS unknown FROM policies_s
UNION ALL
SELECT 'policies' AS table_name, 'valid_insurance_coverage' AS rule, count(*) FILTER (WHERE (insurance_coverage > 0)) AS passed, count(*) FILTER (WHERE NOT (insurance_coverage > 0)) AS failed, count(*) FILTER (WHERE (insurance_coverage > 0) IS NULL) AS unknown FROM policies_s
UNION ALL
SELECT 'payments' AS table_name, 'valid_payment' AS rule, count(*) FILTER (WHERE (payment_id IS NOT NULL)) AS passed, count(*) FILTER (WHERE NOT (payment_id IS NOT NULL)) AS failed, count(*) FILTER (WHERE (payment_id IS NOT NULL) IS NULL) AS unknown FROM payments_s
UNION ALL
SELECT 'payments' AS table_name, 'valid_policy' AS rule, count(*) FILTER (WHERE (policy_number IS NOT NULL)) AS passed, count(*) FILTER (WHERE NOT (policy_number IS NOT NULL)) AS failed, count(*) FILTER (WHERE (policy_number IS NOT NULL) IS NULL) AS unknown FROM payments_s
UNION ALL
SELECT 'payments' AS table_name, 'valid_paid_amount' AS rule, count(*) FILTER (WHERE (paid_amount > 0)) AS passed, count(*) FILTER (WHERE NOT (paid_amount > 0)) AS failed, count(*) FILTER (WHERE (paid_amount > 0) IS NULL) AS unknown FROM payments_s
UNION ALL
SELECT 'provider' AS table_name, 'valid_provider' AS rule, count(*) FILTER (WHERE (provider_id IS NOT NULL)) AS passed, count(*) FILTER (WHERE NOT (provider_id IS NOT NULL)) AS failed, count(*) FILTER (WHERE (provider_id IS NOT NULL) IS NULL) AS unknown FROM provider_s
UNION ALL
SELECT 'provider' AS table_name, 'valid_phone' AS rule, count(*) FILTER (WHERE (length(phone) = 10)) AS passed, count(*) FILTER (WHERE NOT (length(phone) = 10)) AS failed, count(*) FILTER (WHERE (length(phone) = 10) IS NULL) AS unknown FROM provider_s
UNION ALL
SELECT 'claims' AS table_name, 'valid_provider' AS rule, count(*) FILTER (WHERE (provider_id IS NOT NULL)) AS passed, count(*) FILTER (WHERE NOT (provider_id IS NOT NULL)) AS failed, count(*) FILTER (WHERE (provider_id IS NOT NULL) IS NULL) AS unknown FROM claims_s
UNION ALL
SELECT 'claims' AS table_name, 'valid_policy' AS rule, count(*) FILTER (WHERE (policy_number IS NOT NULL)) AS passed, count(*) FILTER (WHERE NOT (policy_number IS NOT NULL)) AS failed, count(*) FILTER (WHERE (policy_number IS NOT NULL) IS NULL) AS unknown FROM claims_s
UNION ALL
SELECT 'claims' AS table_name, 'valid_claim' AS rule, count(*) FILTER (WHERE (claim_number IS NOT NULL)) AS passed, count(*) FILTER (WHERE NOT (claim_number IS NOT NULL)) AS failed, count(*) FILTER (WHERE (claim_number IS NOT NULL) IS NULL) AS unknown FROM claims_s
UNION ALL
SELECT 'claims' AS table_name, 'valid_amount_claimed' AS rule, count(*) FILTER (WHERE (amount_claimed > 0)) AS passed, count(*) FILTER (WHERE NOT (amount_claimed > 0)) AS failed, count(*) FILTER (WHERE (amount_claimed > 0) IS NULL) AS unknown FROM claims_s
UNION ALL
SELECT 'reimbursement' AS table_name, 'valid_claim' AS rule, count(*) FILTER (WHERE (claim_number IS NOT NULL)) AS passed, count(*) FILTER (WHERE NOT (claim_number IS NOT NULL)) AS failed, count(*) FILTER (WHERE (claim_number IS NOT NULL) IS NULL) AS unknown FROM reimbursement_s
UNION ALL
SELECT 'reimbursement' AS table_name, 'valid_amount_approved' AS rule, count(*) FILTER (WHERE (amount_approved > 0)) AS passed, count(*) FILTER (WHERE NOT (amount_approved > 0)) AS failed, count(*) FILTER (WHERE (amount_approved > 0) IS NULL) AS unknown FROM reimbursement_s
UNION ALL
SELECT 'rejected_claims' AS table_name, 'valid_claim' AS rule, count(*) FILTER (WHERE (claim_number IS NOT NULL)) AS passed, count(*) FILTER (WHERE NOT (claim_number IS NOT NULL)) AS failed, count(*) FILTER (WHERE (claim_number IS NOT NULL) IS NULL) AS unknown FROM rejected_claims_s
UNION ALL
SELECT 'rejected_claims' AS table_name, 'valid_rejection' AS rule, count(*) FILTER (WHERE (rejection_id IS NOT NULL)) AS passed, count(*) FILTER (WHERE NOT (rejection_id IS NOT NULL)) AS failed, count(*) FILTER (WHERE (rejection_id IS NOT NULL) IS NULL) AS unknown FROM rejected_claims_s
