WITH all_grants AS MATERIALIZED {{access_grants}},
cells AS MATERIALIZED (
    SELECT
        bu_code, lower(customer_name) AS customer_name, lower(item_type) AS item_type,
        count(*) AS lines, sum(amount_usd) AS usd
    FROM {{sales_fact}}
    GROUP BY ALL
),
seen AS (
    SELECT DISTINCT user_email, c.*
    FROM cells c
    JOIN all_grants g
        ON g.bu_code IN ('All', c.bu_code)
        AND g.customer_name IN ('All', c.customer_name)
        AND g.item_type IN ('All', c.item_type)
)
SELECT
    user_email,
    grant_count,
    coalesce(sum(lines), 0)::BIGINT AS visible_lines,
    coalesce(sum(usd), 0)::DECIMAL(28, 2) AS visible_usd,
    coalesce(sum(lines), 0) = (SELECT coalesce(sum(lines), 0) FROM cells) AS sees_everything
FROM (SELECT user_email, count(*) AS grant_count FROM all_grants GROUP BY ALL)
LEFT JOIN seen USING (user_email)
GROUP BY user_email, grant_count
