WITH members AS MATERIALIZED (
    SELECT DISTINCT transaction_nsid AS basket, item_nsid AS item
    FROM raw_transactionline
    WHERE transaction_nsid IS NOT NULL AND item_nsid IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM members)
SELECT
    a.item AS item_a,
    b.item AS item_b,
    count(*) AS pair_baskets,
    a.baskets AS a_baskets,
    b.baskets AS b_baskets,
    count(*) / a.baskets AS confidence_ab,
    count(*) / b.baskets AS confidence_ba,
    count(*) * (SELECT count(DISTINCT basket) FROM members) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets
HAVING count(*) >= 10
