WITH reading AS (SELECT customer_id, activity_timestamp AS moment, max(heart_rate) FILTER (WHERE heart_rate > 0) AS rate, max(total_steps) FILTER (WHERE total_steps >= 0) AS steps
                 FROM customer_stream WHERE customer_id IS NOT NULL GROUP BY ALL),
     active AS (SELECT customer_id, count(DISTINCT date_trunc('day', moment)) AS active_days, sum(steps) / count(DISTINCT date_trunc('day', moment)) AS avg_daily_steps, avg(rate) AS avg_heart_rate FROM reading GROUP BY customer_id),
     held AS (SELECT DISTINCT customer_id, policy_number FROM policies),
     claimed AS (SELECT held.customer_id, count(*) AS n, sum(amount_claimed) AS amount FROM (SELECT DISTINCT * FROM claims) c JOIN held ON held.policy_number = c.policy_number GROUP BY held.customer_id)
SELECT active.*, coalesce(n, 0) AS claim_count, coalesce(amount, 0) AS amount_claimed
FROM active LEFT JOIN claimed ON claimed.customer_id = active.customer_id
