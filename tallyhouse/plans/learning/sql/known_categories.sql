-- The items that get a suggestion, with their known category and their part in learning.
SELECT
    item_nsid,
    CASE WHEN known IS NULL THEN 'score' WHEN item_nsid % 5 = 0 THEN 'test' ELSE 'train' END
        AS split,
    known AS known_category_nsid
FROM {{dim_item}}
LEFT JOIN (SELECT DISTINCT item_category_nsid AS known FROM raw_item_category)
    ON known = item_category_nsid
