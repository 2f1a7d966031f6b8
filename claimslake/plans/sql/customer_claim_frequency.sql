WITH c AS (SELECT DISTINCT * FROM claims),
     p AS (SELECT DISTINCT * FROM policies),
     qtr AS (SELECT p.customer_id, quarter(c.claim_date) AS qt, count(*) AS n, sum(p.daily_premium) AS prem, count(c.claim_number) AS numbered, count(*) FILTER (WHERE c.amount_claimed > p.insurance_coverage) AS invalid FROM c JOIN p ON c.policy_number = p.policy_number GROUP BY 1, 2),
     freq AS (SELECT customer_id, avg(n) AS average_claim_frequency FROM qtr GROUP BY 1)
SELECT * FROM freq
