WITH used AS (SELECT customer_id, year(policy_start_date) AS first, year(policy_end_date) AS last FROM policies WHERE customer_id IS NOT NULL AND policy_start_date <= policy_end_date),
     members AS (SELECT customer_id, min(first) AS cohort_year FROM used GROUP BY customer_id),
     grid AS (SELECT m.*, y.year FROM members m JOIN (SELECT unnest(range((SELECT min(first) FROM used), (SELECT max(last) + 1 FROM used))) AS year) y ON y.year >= m.cohort_year)
SELECT cohort_year, year, count(*) AS cohort_size,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM used u WHERE u.customer_id = grid.customer_id AND grid.year BETWEEN u.first AND u.last)) AS covered,
       covered / cohort_size AS retention
FROM grid GROUP BY cohort_year, year
