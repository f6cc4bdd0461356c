WITH yearly AS MATERIALIZED (
    SELECT
        item_category,
        CASE WHEN quantity IS NOT NULL THEN item_nsid END AS item,
        year(transaction_date)::INT AS sales_year,
        sum(amount_usd) AS usd, sum(quantity) AS units
    FROM {{revenue_lines}}
    WHERE amount_usd IS NOT NULL
    GROUP BY ALL
),
items AS (
    SELECT
        coalesce(now.item_category, was.item_category) AS item_category,
        coalesce(now.sales_year, was.sales_year + 1) AS sales_year,
        CASE
            WHEN coalesce(now.item, was.item) IS NULL THEN 'other'
            WHEN was.usd IS NULL THEN 'new'
            WHEN now.usd IS NULL THEN 'lost'
            ELSE 'kept'
        END AS kind,
        coalesce(was.usd, 0) AS prior_usd,
        coalesce(now.usd, 0) AS revenue_usd,
        revenue_usd - prior_usd AS change,
        was.usd::DOUBLE * (now.units::DOUBLE / nullif(was.units, 0)::DOUBLE - 1) AS growth,
        coalesce(round(try_cast(growth AS DECIMAL(24, 6)), 2), 0) AS volume
    FROM yearly now
    FULL JOIN yearly was
        ON was.item_category IS NOT DISTINCT FROM now.item_category
        AND was.item IS NOT DISTINCT FROM now.item
        AND was.sales_year + 1 = now.sales_year
)
SELECT
    item_category,
    sales_year,
    sum(prior_usd)::DECIMAL(28, 2) AS prior_usd,
    sum(if(kind = 'new', change, 0))::DECIMAL(28, 2) AS new_items_usd,
    sum(if(kind = 'lost', change, 0))::DECIMAL(28, 2) AS lost_items_usd,
    sum(if(kind = 'kept', volume, 0))::DECIMAL(28, 2) AS volume_usd,
    sum(if(kind = 'kept', change - volume, 0))::DECIMAL(28, 2) AS price_usd,
    sum(if(kind = 'other', change, 0))::DECIMAL(28, 2) AS other_usd,
    sum(revenue_usd)::DECIMAL(28, 2) AS revenue_usd
FROM items
WHERE sales_year > (SELECT min(sales_year) FROM yearly)
    AND sales_year <= (SELECT max(sales_year) FROM yearly)
GROUP BY item_category, sales_year
