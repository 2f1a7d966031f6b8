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
UNION ALL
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
UNION ALL
SELECT 'providers_agg_facts' AS table_name, count(*) AS row_count FROM (WITH c AS (SELECT DISTINCT * FROM claims),
     r AS (SELECT DISTINCT * FROM reimbursement),
     j AS (SELECT DISTINCT * FROM rejected_claims),
     profit AS (SELECT k.provider_id, CAST(sum(CASE WHEN r.amount_approved IS NULL THEN 0 ELSE k.amount_claimed - r.amount_approved END) AS DECIMAL(38,2)) AS total_profit FROM c AS k LEFT JOIN r ON k.claim_number = r.claim_number WHERE NOT EXISTS (SELECT 1 FROM j WHERE j.claim_number = k.claim_number) GROUP BY k.provider_id),
     settle AS (SELECT c.provider_id, avg(CASE WHEN j.reason IS NULL THEN (CASE WHEN r.amount_approved IS NULL THEN 0 ELSE r.reimbursement_date - c.claim_date END) END) AS average_settlement_time, count(*) FILTER (WHERE j.reason IS NULL AND r.amount_approved IS NOT NULL) AS total_reimburse_claims FROM c LEFT JOIN r ON c.claim_number = r.claim_number LEFT JOIN j ON c.claim_number = j.claim_number GROUP BY c.provider_id),
     rej AS (SELECT c.provider_id, count(j.reason) AS total_rejected_claims FROM c JOIN j ON c.claim_number = j.claim_number GROUP BY c.provider_id)
SELECT profit.provider_id, profit.total_profit, settle.average_settlement_time, settle.total_reimburse_claims, rej.total_rejected_claims
FROM profit JOIN settle ON profit.provider_id = settle.provider_id JOIN rej ON profit.provider_id = rej.provider_id)
UNION ALL
SELECT 'agents_agg_facts' AS table_name, count(*) AS row_count FROM (WITH cu AS (SELECT DISTINCT * FROM customers),
     p AS (SELECT DISTINCT * FROM policies),
     ms AS (SELECT cu.agent_id, CAST(month(p.policy_start_date) AS INTEGER) AS start_month, count(p.policy_number) AS policies_sold FROM cu JOIN p ON cu.customer_id = p.customer_id GROUP BY 1, 2),
     ap AS (SELECT cu.agent_id, CAST(sum(p.daily_premium) AS DECIMAL(38,2)) AS total_premium_collected FROM cu JOIN p ON cu.customer_id = p.customer_id GROUP BY 1),
     ar AS (SELECT cu.agent_id, count(*) AS number_of_renewing_customers FROM cu JOIN p ON cu.customer_id = p.customer_id WHERE p.policy_start_date IS NOT NULL GROUP BY 1)
SELECT ap.agent_id, ap.total_premium_collected, ar.number_of_renewing_customers, ms.start_month, ms.policies_sold
FROM ap LEFT JOIN ar ON ap.agent_id = ar.agent_id LEFT JOIN ms ON ap.agent_id = ms.agent_id)
UNION ALL
SELECT 'customers_agg_facts' AS table_name, count(*) AS row_count FROM (WITH c AS (SELECT DISTINCT * FROM claims),
     p AS (SELECT DISTINCT * FROM policies),
     r AS (SELECT DISTINCT * FROM reimbursement),
     j AS (SELECT DISTINCT * FROM rejected_claims),
     ren AS (SELECT customer_id, count(policy_number) AS total_policy_renewals FROM p GROUP BY 1),
     qtr AS (SELECT p.customer_id, quarter(c.claim_date) AS qt, count(*) AS n, sum(p.daily_premium) AS prem, count(c.claim_number) AS numbered, count(*) FILTER (WHERE c.amount_claimed > p.insurance_coverage) AS invalid FROM c JOIN p ON c.policy_number = p.policy_number GROUP BY 1, 2),
     freq AS (SELECT customer_id, avg(n) AS average_claim_frequency FROM qtr GROUP BY 1),
     prat AS (SELECT customer_id, avg(CASE WHEN numbered = 0 THEN NULL ELSE CAST(prem AS DOUBLE) / numbered END) AS quarterly_avg_ratio FROM qtr GROUP BY 1),
     inv AS (SELECT customer_id, CAST(sum(invalid) AS BIGINT) AS invalid_claims FROM qtr GROUP BY 1),
     sd AS (SELECT p.customer_id, avg(r.reimbursement_date - c.claim_date) AS average_settlement_days, CAST(sum(r.amount_approved) AS DOUBLE) / NULLIF(CAST(sum(c.amount_claimed) AS DOUBLE), 0) AS reimbursement_to_claim_ratio FROM c JOIN p ON c.policy_number = p.policy_number JOIN r ON c.claim_number = r.claim_number GROUP BY 1),
     crj AS (SELECT p.customer_id, count(p.customer_id) AS total_claims_rejected FROM c JOIN p ON c.policy_number = p.policy_number JOIN j ON c.claim_number = j.claim_number GROUP BY 1)
SELECT ren.customer_id, ren.total_policy_renewals, freq.average_claim_frequency, prat.quarterly_avg_ratio,
       sd.average_settlement_days, sd.reimbursement_to_claim_ratio, crj.total_claims_rejected, inv.invalid_claims
FROM ren LEFT JOIN freq ON ren.customer_id = freq.customer_id LEFT JOIN prat ON ren.customer_id = prat.customer_id
LEFT JOIN sd ON ren.customer_id = sd.customer_id LEFT JOIN crj ON ren.customer_id = crj.customer_id
LEFT JOIN inv ON ren.customer_id = inv.customer_id)
