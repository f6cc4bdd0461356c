WITH all_grants AS MATERIALIZED {{access_grants}},
chosen AS (
    SELECT user_email
    FROM all_grants
    GROUP BY user_email
    HAVING NOT bool_or(bu_code = 'All' AND customer_name = 'All' AND item_type = 'All')
    ORDER BY count(*) DESC, user_email
    LIMIT 1
)
SELECT DISTINCT
    user_email, transaction_nsid, transaction_line_nsid, f.bu_code, f.customer_name, f.item_type,
    amount_usd
FROM {{sales_fact}} f
JOIN (FROM all_grants SEMI JOIN chosen USING (user_email)) g
    ON g.bu_code IN ('All', f.bu_code)
    AND g.customer_name IN ('All', lower(f.customer_name))
    AND g.item_type IN ('All', lower(f.item_type))
