-- The columns that each entity's file may name, with their type and, for text, length.
SELECT entity, c[1] AS column_name, c[2] AS kind, c[3]::INT AS size
FROM (
    SELECT entity, string_split(unnest(regexp_split_to_array(columns, '\s+')), ':') AS c
    FROM (
        VALUES
            ('customer', 'customer_nsid:bigint customer_name:text:255 customer_tier:text:100'),
            ('deleted_records', 'transaction_nsid:bigint deleted_date:date'),
            ('fx_avg_rate', 'original_currency:text:3 target_currency:text:3'),
            ('item', 'item_nsid:bigint item_category_nsid:bigint item_pattern_nsid:bigint
                item_name:text:255 item_code:text:100 item_type:text:100 project_code:text:100'),
            ('item_category', 'item_category_nsid:bigint item_category:text:255
                item_sub_category:text:255'),
            ('item_pattern', 'item_pattern_nsid:bigint item_pattern:text:255'),
            ('sales_budget', 'customer_name:text:255 bu_code:text:50 bu_currency:text:3
                budget_year:int budget_version:text:100 budget_date:date
                sales_amount_bu_currency:money'),
            ('subsidiary', 'bu_nsid:bigint bu_code:text:50 bu_currency:text:3
                bu_country_code:text:10 bu_legal_name:text:255 bu_commercial_group:text:255'),
            ('transaction', 'transaction_nsid:bigint bu_nsid:bigint customer_nsid:bigint
                transaction_type:text:100 transaction_status:text:100 transaction_number:text:100
                transaction_date:date transaction_last_modified_date:timestamp
                expected_delivery_date:date'),
            ('transactionline', 'transaction_nsid:bigint item_nsid:bigint
                transaction_line_nsid:bigint quantity:quantity foreign_amount:money
                foreign_currency:text:3 bu_rate:rate
                transaction_line_last_modified_date:timestamp'),
            ('user_rls', 'user_email:text:255 authorized_bu_code:text:500
                authorized_customer_name:text:255 authorized_item_type:text:255')
    ) t (entity, columns)
)
