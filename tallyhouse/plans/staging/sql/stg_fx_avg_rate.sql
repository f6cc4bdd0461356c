-- DuckDB's upper() maps one letter to one letter, so the sharp s is spelled out first.
SELECT * REPLACE (
    nullif(upper(replace(trim(original_currency, ' '), 'ß', 'ss')), '') AS original_currency,
    nullif(upper(replace(trim(target_currency, ' '), 'ß', 'ss')), '') AS target_currency
)
FROM raw_fx_avg_rate
