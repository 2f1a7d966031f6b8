WITH c AS (SELECT DISTINCT * FROM claims)
SELECT CAST(sum(amount_claimed) AS DOUBLE) / count(amount_claimed) AS average_claim_amount FROM c
