WITH checks (check_no, check_name) AS (
    VALUES
        (1, 'Transaction lines missing transactions'),
        (2, 'Transaction lines missing items'),
        (3, 'Transactions missing customers'),
        (4, 'Items missing item categories'),
        (5, 'Items missing item patterns'),
        (6, 'Transactions missing subsidiaries'),
        (7, 'Sales budgets missing subsidiaries'),
        (8, 'Transaction currencies missing USD FX rates'),
        (9, 'Budget currencies missing USD FX rates')
)
SELECT
    check_no,
    check_name,
    if(check_no <= 7, coalesce(sum(child_rows), 0), count(value))::BIGINT AS violation_count,
    if(count(value) = 0, 'PASS', 'FAIL') AS status,
    string_agg(value, ', ' ORDER BY value) FILTER (check_no > 7) AS missing_values
FROM checks LEFT JOIN {{missing_values}} USING (check_no)
GROUP BY check_no, check_name
