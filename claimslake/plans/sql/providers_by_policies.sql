WITH v AS (SELECT DISTINCT * FROM provider),
     c AS (SELECT DISTINCT * FROM claims),
     p AS (SELECT DISTINCT * FROM policies)
SELECT v.provider_name, count(DISTINCT p.policy_number) AS policies_sold
FROM v LEFT JOIN c ON v.provider_id = c.provider_id LEFT JOIN p ON c.policy_number = p.policy_number
GROUP BY v.provider_name ORDER BY policies_sold DESC, provider_name ASC NULLS LAST LIMIT 5
