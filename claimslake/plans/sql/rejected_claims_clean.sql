SELECT DISTINCT rejection_id, claim_number, rejection_date, reason FROM rejected_claims
