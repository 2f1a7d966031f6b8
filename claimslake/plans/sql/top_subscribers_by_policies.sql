WITH cu AS (SELECT DISTINCT * FROM customers),
     p AS (SELECT DISTINCT * FROM policies),
     s AS (SELECT DISTINCT sub_id, name, sub_type, CASE WHEN mail = '-' THEN NULL ELSE mail END AS mail, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(phone, '[()\-\s]', '', 'g'), '\+91', '', 'g'), ',', '/', 'g'), '(\d{11})([^/])', '\1/\2', 'g'), '/(\d{8})/', '/022\1/', 'g') AS phone FROM subscribers)
SELECT s.sub_id, s.name AS subscriber_name, count(p.policy_number) AS policy_count
FROM s JOIN cu ON s.sub_id = cu.sub_id JOIN p ON cu.customer_id = p.customer_id
GROUP BY s.sub_id, s.name
ORDER BY policy_count DESC, sub_id ASC NULLS LAST, subscriber_name ASC NULLS LAST LIMIT 5
