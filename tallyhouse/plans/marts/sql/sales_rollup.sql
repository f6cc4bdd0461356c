SELECT
    (4 - bit_count(grouping(month_start, bu_commercial_group, bu_code, item_category)))::INT
        AS depth,
    month_start, bu_commercial_group, bu_code, item_category,
    count(*) AS line_count,
    count(DISTINCT transaction_nsid) AS transaction_count,
    count(*) - count(amount_usd) AS unconverted_lines,
    coalesce(sum(amount_usd), 0)::DECIMAL(28, 2) AS revenue_usd
FROM {{revenue_lines}}
GROUP BY ROLLUP (month_start, bu_commercial_group, bu_code, item_category)
HAVING count(*) > 0
