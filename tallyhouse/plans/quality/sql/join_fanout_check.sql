WITH parents AS MATERIALIZED {{parent_values}},
children AS MATERIALIZED (
    SELECT
        *,
        (SELECT count(*) FROM parents p WHERE p.check_no = c.check_no AND p.value = c.value) AS n
    FROM {{child_values}} c
),
unused AS (SELECT DISTINCT * FROM parents ANTI JOIN children USING (check_no, value))
SELECT
    checks.check_no::INT AS check_no,
    count(n) AS child_rows,
    count(*) FILTER (n >= 1) AS matched_rows,
    count(*) FILTER (n >= 2) AS ambiguous_rows,
    coalesce(sum(n), 0)::BIGINT AS joined_rows,
    (SELECT count(*) FROM unused WHERE unused.check_no = checks.check_no) AS unused_parent_keys
FROM range(1, 8) checks (check_no) LEFT JOIN children USING (check_no)
GROUP BY checks.check_no
