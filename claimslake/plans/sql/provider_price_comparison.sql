WITH c AS (SELECT DISTINCT * FROM claims),
     kept AS (SELECT provider_id, treatment, CAST(amount_claimed AS DOUBLE) AS amount FROM c WHERE provider_id IS NOT NULL AND amount_claimed > 0),
     peers AS (SELECT treatment, median(amount) AS peer_median FROM kept GROUP BY treatment)
SELECT provider_id, kept.treatment, count(*) AS claim_count, median(amount) AS median_claimed, peer_median, median(amount) / peer_median AS price_ratio
FROM kept JOIN peers ON kept.treatment IS NOT DISTINCT FROM peers.treatment
GROUP BY provider_id, kept.treatment, peer_median
