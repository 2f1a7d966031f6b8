WITH c AS (SELECT DISTINCT * FROM claims),
     cbt AS (SELECT treatment, count(*) AS total_claims_new FROM c GROUP BY treatment)
SELECT * FROM cbt
