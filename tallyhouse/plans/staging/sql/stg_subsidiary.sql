SELECT * REPLACE (
    nullif(upper(replace(trim(bu_code, ' '), 'ß', 'ss')), '') AS bu_code,
    nullif(upper(replace(trim(bu_currency, ' '), 'ß', 'ss')), '') AS bu_currency,
    nullif(upper(replace(trim(bu_country_code, ' '), 'ß', 'ss')), '') AS bu_country_code,
    nullif(trim(bu_legal_name, ' '), '') AS bu_legal_name,
    nullif(trim(bu_commercial_group, ' '), '') AS bu_commercial_group
)
FROM raw_subsidiary
