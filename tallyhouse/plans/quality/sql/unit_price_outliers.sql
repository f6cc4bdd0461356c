WITH priced AS (
    SELECT
        transaction_nsid, transaction_line_nsid, item_nsid, foreign_currency,
        foreign_amount::DOUBLE / quantity::DOUBLE AS unit_price
    FROM {{stg_transactionline}}
    WHERE COLUMNS(['item_nsid', 'foreign_currency', 'foreign_amount']) IS NOT NULL AND quantity <> 0
)
SELECT *, median(unit_price) OVER peers AS median_price
FROM priced
WINDOW peers AS (PARTITION BY item_nsid, foreign_currency)
QUALIFY count(*) OVER peers >= 5
    AND median_price > 0
    AND (unit_price > 5 * median_price OR unit_price < median_price / 5)
