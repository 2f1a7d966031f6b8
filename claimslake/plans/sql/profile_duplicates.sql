SELECT *, count(*) AS count FROM policies GROUP BY ALL HAVING count(*) > 1
