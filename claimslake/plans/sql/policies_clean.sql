SELECT DISTINCT policy_number, customer_id, plan_id, policy_start_date, policy_end_date, daily_premium, insurance_coverage FROM policies
