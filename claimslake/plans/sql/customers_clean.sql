SELECT DISTINCT customer_id, customer_name, agent_id, sub_id, sex, birthdate, family_members, customers_email, phone FROM customers
