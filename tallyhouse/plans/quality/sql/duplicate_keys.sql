SELECT table_name, key[1] AS key_1, key[2] AS key_2, key[3] AS key_3, count(*) AS duplicate_count
FROM {{view_keys}}
GROUP BY ALL
HAVING count(*) > 1
