SELECT * REPLACE (
    nullif(upper(replace(trim(foreign_currency, ' '), 'ß', 'ss')), '') AS foreign_currency
)
FROM raw_transactionline
