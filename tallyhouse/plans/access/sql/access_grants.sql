WITH entries AS (
    SELECT
        lower(trim(user_email, ' ')) AS user_email,
        upper(replace(trim(unnest(string_split(authorized_bu_code, ',')), ' '), 'ß', 'ss'))
            AS bu_code,
        lower(trim(authorized_customer_name, ' ')) AS customer_name,
        lower(trim(authorized_item_type, ' ')) AS item_type
    FROM raw_user_rls
),
grants AS (
    SELECT DISTINCT
        user_email,
        if(bu_code = 'ALL', 'All', bu_code) AS bu_code,
        if(customer_name = 'all', 'All', customer_name) AS customer_name,
        if(item_type = 'all', 'All', item_type) AS item_type
    FROM entries
    WHERE COLUMNS(*) <> ''
)
SELECT
    *,
    bu_code = 'All' OR EXISTS (FROM {{stg_subsidiary}} s WHERE s.bu_code = g.bu_code)
        AS known_bu_code,
    customer_name = 'All'
        OR EXISTS (FROM {{stg_customer}} c WHERE lower(c.customer_name) = g.customer_name)
        AS known_customer,
    item_type = 'All' OR EXISTS (FROM {{stg_item}} i WHERE lower(i.item_type) = g.item_type)
        AS known_item_type
FROM grants g
