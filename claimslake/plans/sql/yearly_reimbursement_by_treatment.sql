WITH c AS (SELECT DISTINCT * FROM claims),
     r AS (SELECT DISTINCT * FROM reimbursement)
SELECT CAST(year(r.reimbursement_date) AS INTEGER) AS year,
       CAST(round(coalesce(sum(CASE WHEN c.treatment = 'Inpatient_Care' THEN r.amount_approved END), 0), 2) AS DECIMAL(38,2)) AS inpatient_care,
       CAST(round(coalesce(sum(CASE WHEN c.treatment = 'Outpatient_Care' THEN r.amount_approved END), 0), 2) AS DECIMAL(38,2)) AS outpatient_care,
       CAST(round(coalesce(sum(CASE WHEN c.treatment = 'Prescription_Drugs' THEN r.amount_approved END), 0), 2) AS DECIMAL(38,2)) AS prescription_drugs,
       CAST(round(coalesce(sum(CASE WHEN c.treatment = 'Mental_Health_Care' THEN r.amount_approved END), 0), 2) AS DECIMAL(38,2)) AS mental_health_care,
       CAST(round(coalesce(sum(CASE WHEN c.treatment = 'Dental_Care' THEN r.amount_approved END), 0), 2) AS DECIMAL(38,2)) AS dental_care,
       CAST(round(coalesce(sum(CASE WHEN c.treatment = 'Vision_Care' THEN r.amount_approved END), 0), 2) AS DECIMAL(38,2)) AS vision_care
FROM r JOIN c ON r.claim_number = c.claim_number
WHERE year(r.reimbursement_date) BETWEEN 2018 AND 2022
GROUP BY 1 ORDER BY 1
