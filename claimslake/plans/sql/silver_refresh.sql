SELECT 'agents_clean' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT agent_id, name, agent_email, phone FROM agents)
UNION ALL
SELECT 'subscribers_clean' AS table_name, count(*) AS row_count FROM (WITH s AS (SELECT DISTINCT sub_id, name, sub_type, CASE WHEN mail = '-' THEN NULL ELSE mail END AS mail, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(phone, '[()\-\s]', '', 'g'), '\+91', '', 'g'), ',', '/', 'g'), '(\d{11})([^/])', '\1/\2', 'g'), '/(\d{8})/', '/022\1/', 'g') AS phone FROM subscribers)
SELECT * FROM s)
UNION ALL
SELECT 'customers_clean' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT customer_id, customer_name, agent_id, sub_id, sex, birthdate, family_members, customers_email, phone FROM customers)
UNION ALL
SELECT 'plans_clean' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT plan_id, inpatient_care, outpatient_care, prescription_drugs, mental_health_care, dental_care, vision_care, deductible, coinsurance, out_of_pocket_maximum, daily_premium, payment_type FROM plans)
UNION ALL
SELECT 'policies_clean' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT policy_number, customer_id, plan_id, policy_start_date, policy_end_date, daily_premium, insurance_coverage FROM policies)
UNION ALL
SELECT 'payments_clean' AS table_name, count(*) AS row_count FROM (WITH pay AS (SELECT CASE WHEN payment_id = '?' THEN NULL ELSE payment_id END AS payment_id, CASE WHEN policy_number = '?' THEN NULL ELSE policy_number END AS policy_number, transaction_date, TRY_CAST(CASE WHEN paid_amount = '?' THEN NULL ELSE paid_amount END AS DECIMAL(18,2)) AS paid_amount FROM payments)
SELECT * FROM pay)
UNION ALL
SELECT 'provider_clean' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT provider_id, provider_name, phone FROM provider)
UNION ALL
SELECT 'claims_clean' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT claim_number, policy_number, provider_id, claim_date, treatment, amount_claimed FROM claims)
UNION ALL
SELECT 'reimbursement_clean' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT claim_number, reimbursement_date, amount_approved FROM reimbursement)
UNION ALL
SELECT 'rejected_claims_clean' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT rejection_id, claim_number, rejection_date, reason FROM rejected_claims)
