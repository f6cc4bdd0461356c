-- For each check, the values that no parent offers.
SELECT check_no, value, count(*) AS child_rows
FROM {{child_values}} ANTI JOIN {{parent_values}} USING (check_no, value)
GROUP BY ALL
