SELECT DISTINCT parameter, value FROM (
  SELECT 'agent_id' AS parameter, Agent_ID AS value FROM agents
  UNION ALL SELECT 'plan_id', Plan_ID FROM plans
  UNION ALL SELECT 'policy_number', Policy_Number FROM policies
  UNION ALL SELECT 'customer_id', Customer_ID FROM customers
  UNION ALL SELECT 'provider_id', Provider_ID FROM provider
  UNION ALL SELECT 'sub_type', Sub_Type FROM subscribers
  UNION ALL SELECT 'rejection_reason', Reason FROM rejected_claims
  UNION ALL SELECT 'treatment', unnest(['Inpatient_Care', 'Prescription_Drugs', 'Vision_Care', 'Outpatient_Care', 'Mental_Health_Care', 'Dental_Care'])
  UNION ALL SELECT 'sort_order', unnest(['ASC', 'DESC'])
) WHERE value IS NOT NULL ORDER BY parameter, value
