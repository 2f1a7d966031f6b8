WITH pl AS (SELECT DISTINCT * FROM plans),
     p AS (SELECT DISTINCT * FROM policies),
     cu AS (SELECT DISTINCT * FROM customers),
     s AS (SELECT DISTINCT sub_id, name, sub_type, CASE WHEN mail = '-' THEN NULL ELSE mail END AS mail, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(phone, '[()\-\s]', '', 'g'), '\+91', '', 'g'), ',', '/', 'g'), '(\d{11})([^/])', '\1/\2', 'g'), '/(\d{8})/', '/022\1/', 'g') AS phone FROM subscribers)
SELECT pl.plan_id, count(DISTINCT s.sub_id) AS subscriber_count
FROM pl JOIN p ON pl.plan_id = p.plan_id JOIN cu ON p.customer_id = cu.customer_id JOIN s ON cu.sub_id = s.sub_id
GROUP BY pl.plan_id ORDER BY subscriber_count DESC, plan_id ASC
