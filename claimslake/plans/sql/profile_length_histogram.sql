SELECT CAST(length(Phone) AS INTEGER) AS phone_length, count(*) AS count FROM agents GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
