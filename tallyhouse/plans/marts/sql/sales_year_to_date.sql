WITH monthly AS MATERIALIZED (
    SELECT customer_nsid, month_start, sum(amount_usd)::DECIMAL(28, 2) AS revenue_usd
    FROM {{revenue_lines}}
    WHERE customer_nsid IS NOT NULL AND month_start IS NOT NULL AND amount_usd IS NOT NULL
    GROUP BY ALL
),
paired AS (
    SELECT
        m.*,
        other.revenue_usd AS usd,
        year(m.month_start) - year(other.month_start) AS years_back,
        month(m.month_start) = month(other.month_start) AS same_month
    FROM monthly m JOIN monthly other USING (customer_nsid)
    WHERE month(other.month_start) <= month(m.month_start)
)
SELECT
    customer_nsid, month_start, revenue_usd,
    sum(if(years_back = 0, usd, 0))::DECIMAL(28, 2) AS ytd_usd,
    sum(if(years_back = 1 AND same_month, usd, 0))::DECIMAL(28, 2) AS prior_year_usd,
    sum(if(years_back = 1, usd, 0))::DECIMAL(28, 2) AS prior_ytd_usd,
    if(prior_ytd_usd > 0, (ytd_usd - prior_ytd_usd)::DOUBLE / prior_ytd_usd::DOUBLE, NULL)
        AS ytd_growth
FROM paired
GROUP BY customer_nsid, month_start, revenue_usd
