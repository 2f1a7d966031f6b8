WITH j AS (SELECT DISTINCT * FROM rejected_claims)
SELECT reason, count(*) AS num_rejected_claims FROM j WHERE reason = 'Pre-Existing Conditions' GROUP BY reason
