WITH names AS MATERIALIZED (
    SELECT
        customer_name AS budget_name,
        nullif(translate(lower(customer_name), ' .,', ''), '') AS key,
        count(*) AS budget_rows
    FROM {{stg_sales_budget}}
    WHERE customer_name IS NOT NULL
    GROUP BY ALL
),
-- DuckDB's levenshtein() counts bytes. Where a key goes beyond ASCII, the pair is first spelled
-- in an alphabet of its own with one byte per character.
pairs AS (
    SELECT
        budget_name, customer_nsid, n.key AS a, h.key AS b,
        if(
            strlen(a || b) > length(a || b),
            array_to_string(list_sort(list_distinct(string_split(a || b, ''))), ''),
            ''
        ) AS letters,
        (SELECT string_agg(chr(code::INT), '' ORDER BY code) FROM range(1, 128) t (code)) AS bytes
    FROM names n JOIN {{name_holders}} h ON abs(length(n.key) - length(h.key)) <= 2
),
nearest AS (
    SELECT *
    FROM (
        SELECT
            *,
            levenshtein(translate(a, letters, bytes), translate(b, letters, bytes)) AS distance
        FROM pairs
    )
    WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY budget_name)
)
SELECT
    budget_name,
    budget_rows,
    min(customer_nsid) AS customer_nsid,
    min(distance)::INT AS distance,
    count(DISTINCT customer_nsid) AS tied_customers
FROM names LEFT JOIN nearest USING (budget_name)
GROUP BY ALL
