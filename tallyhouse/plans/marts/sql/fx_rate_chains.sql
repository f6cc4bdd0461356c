WITH RECURSIVE quotes AS MATERIALIZED {{monthly_quotes}},
chains AS (
    SELECT month, [currency, target] AS route, rate::DOUBLE AS usd_rate
    FROM quotes
    WHERE target = 'USD'
    UNION ALL
    SELECT c.month, [q.currency] || c.route, q.rate::DOUBLE * c.usd_rate
    FROM chains c JOIN quotes q ON q.month = c.month AND q.target = c.route[1]
    WHERE NOT list_contains(c.route, q.currency)
)
SELECT
    c.route[1] AS currency,
    month AS month_start,
    (len(c.route) - 1)::INT AS hops,
    array_to_string(c.route, '>') AS route,
    usd_rate
FROM chains c
QUALIFY 1 = row_number() OVER (PARTITION BY month, c.route[1] ORDER BY len(c.route), c.route)
