SELECT DISTINCT provider_id, provider_name, phone FROM provider
