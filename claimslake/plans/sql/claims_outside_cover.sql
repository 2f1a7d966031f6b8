WITH holders AS (SELECT DISTINCT Policy_Number, Customer_ID FROM policies WHERE Customer_ID IS NOT NULL),
valid AS (SELECT * FROM policies WHERE Policy_Start_Date <= Policy_End_Date),
used AS (SELECT DISTINCT * FROM claims WHERE Claim_Date IS NOT NULL AND Policy_Number IN (SELECT Policy_Number FROM holders)),
paid AS (SELECT Claim_Number, sum(Amount_Approved) AS approved FROM (SELECT DISTINCT * FROM reimbursement) GROUP BY 1)
SELECT c.Claim_Number, c.Policy_Number, c.Claim_Date, c.Amount_Claimed, coalesce(p.approved, 0),
       c.Claim_Date - (SELECT max(v.Policy_End_Date) FROM holders h JOIN valid v USING (Customer_ID)
                       WHERE h.Policy_Number = c.Policy_Number AND v.Policy_End_Date < c.Claim_Date)
FROM used c LEFT JOIN paid p USING (Claim_Number)
WHERE NOT EXISTS (SELECT 1 FROM holders h JOIN valid v USING (Customer_ID) WHERE h.Policy_Number = c.Policy_Number
                  AND c.Claim_Date BETWEEN v.Policy_Start_Date AND v.Policy_End_Date)
