WITH ranked AS (
    SELECT
        item_nsid,
        sum(amount_usd)::DECIMAL(28, 2) AS revenue_usd,
        row_number() OVER (ORDER BY sum(amount_usd) DESC, item_nsid) AS place,
        sum(sum(amount_usd)) OVER (ORDER BY sum(amount_usd) DESC, item_nsid) AS so_far,
        sum(sum(amount_usd)) OVER () AS overall
    FROM {{revenue_lines}}
    WHERE item_nsid IS NOT NULL
    GROUP BY item_nsid
    HAVING sum(amount_usd) > 0
)
SELECT item_nsid, place, revenue_usd, so_far::DOUBLE / overall::DOUBLE AS cumulative_share, CASE
    WHEN so_far - revenue_usd < 0.80 * overall THEN 'A'
    WHEN so_far - revenue_usd < 0.95 * overall THEN 'B'
    ELSE 'C'
END AS abc_class
FROM ranked
