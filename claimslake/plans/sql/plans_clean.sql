SELECT DISTINCT plan_id, inpatient_care, outpatient_care, prescription_drugs, mental_health_care, dental_care, vision_care, deductible, coinsurance, out_of_pocket_maximum, daily_premium, payment_type FROM plans
