SELECT DISTINCT agent_id, name, agent_email, phone FROM agents
