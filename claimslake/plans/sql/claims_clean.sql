SELECT DISTINCT claim_number, policy_number, provider_id, claim_date, treatment, amount_claimed FROM claims
