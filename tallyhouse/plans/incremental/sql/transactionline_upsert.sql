SELECT *
FROM {{line_versions}}
WHERE transaction_nsid IS NOT NULL AND transaction_line_nsid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_nsid, transaction_line_nsid
    ORDER BY transaction_line_last_modified_date DESC, item_nsid DESC, quantity DESC,
        foreign_amount DESC, foreign_currency DESC, bu_rate DESC
)
