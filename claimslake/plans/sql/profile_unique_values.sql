SELECT DISTINCT 'plans' AS table_name, 'Plan_ID' AS column_name, CAST(Plan_ID AS VARCHAR) AS value FROM plans
UNION
SELECT DISTINCT 'plans' AS table_name, 'Inpatient_Care' AS column_name, CAST(Inpatient_Care AS VARCHAR) AS value FROM plans
UNION
SELECT DISTINCT 'plans' AS table_name, 'Outpatient_Care' AS column_name, CAST(Outpatient_Care AS VARCHAR) AS value FROM plans
UNION
SELECT DISTINCT 'plans' AS table_name, 'Prescription_Drugs' AS column_name, CAST(Prescription_Drugs AS VARCHAR) AS value FROM plans
UNION
SELECT DISTINCT 'plans' AS table_name, 'Mental_Health_Care' AS column_name, CAST(Mental_Health_Care AS VARCHAR) AS value FROM plans
UNION
SELECT DISTINCT 'plans' AS table_name, 'Dental_Care' AS column_name, CAST(Dental_Care AS VARCHAR) AS value FROM plans
UNION
SELECT DISTINCT 'plans' AS table_name, 'Vision_Care' AS column_name, CAST(Vision_Care AS VARCHAR) AS value FROM plans
UNION
SELECT DISTINCT 'plans' AS table_name, 'Deductible' AS column_name, CAST(Deductible AS VARCHAR) AS value FROM plans
UNION
SELECT DISTINCT 'plans' AS table_name, 'Coinsurance' AS column_name, CAST(Coinsurance AS VARCHAR) AS value FROM plans
UNION
SELECT DISTINCT 'plans' AS table_name, 'Out_Of_Pocket_Maximum' AS column_name, CAST(Out_Of_Pocket_Maximum AS VARCHAR) AS value FROM plans
UNION
SELECT DISTINCT 'plans' AS table_name, 'Daily_Premium' AS column_name, CAST(Daily_Premium AS VARCHAR) AS value FROM plans
UNION
SELECT DISTINCT 'plans' AS table_name, 'Payment_Type' AS column_name, CAST(Payment_Type AS VARCHAR) AS value FROM plans
UNION
SELECT DISTINCT 'customers' AS table_name, 'Customer_ID' AS column_name, CAST(Customer_ID AS VARCHAR) AS value FROM customers
UNION
SELECT DISTINCT 'customers' AS table_name, 'Customer_Name' AS column_name, CAST(Customer_Name AS VARCHAR) AS value FROM customers
UNION
SELECT DISTINCT 'customers' AS table_name, 'Agent_ID' AS column_name, CAST(Agent_ID AS VARCHAR) AS value FROM customers
UNION
SELECT DISTINCT 'customers' AS table_name, 'Sub_ID' AS column_name, CAST(Sub_ID AS VARCHAR) AS value FROM customers
UNION
SELECT DISTINCT 'customers' AS table_name, 'Sex' AS column_name, CAST(Sex AS VARCHAR) AS value FROM customers
UNION
SELECT DISTINCT 'customers' AS table_name, 'Birthdate' AS column_name, CAST(Birthdate AS VARCHAR) AS value FROM customers
UNION
SELECT DISTINCT 'customers' AS table_name, 'Family_Members' AS column_name, CAST(Family_Members AS VARCHAR) AS value FROM customers
UNION
SELECT DISTINCT 'customers' AS table_name, 'Customers_Email' AS column_name, CAST(Customers_Email AS VARCHAR) AS value FROM customers
UNION
SELECT DISTINCT 'customers' AS table_name, 'Phone' AS column_name, CAST(Phone AS VARCHAR) AS value FROM customers
UNION
SELECT DISTINCT 'claims' AS table_name, 'Treatment' AS column_name, CAST(Treatment AS VARCHAR) AS value FROM claims
UNION
SELECT DISTINCT 'rejected_claims' AS table_name, 'Reason' AS column_name, CAST(Reason AS VARCHAR) AS value FROM rejected_claims
