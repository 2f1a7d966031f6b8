WITH c AS (SELECT DISTINCT * FROM claims),
     j AS (SELECT DISTINCT * FROM rejected_claims),
     rej AS (SELECT c.provider_id, count(j.reason) AS total_rejected_claims FROM c JOIN j ON c.claim_number = j.claim_number GROUP BY c.provider_id)
SELECT provider_id, total_rejected_claims FROM rej
