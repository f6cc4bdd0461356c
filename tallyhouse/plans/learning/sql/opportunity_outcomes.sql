-- The opportunities that are scored, with their outcome and their part in learning.
SELECT
    transaction_nsid,
    CASE
        WHEN won IS NULL OR transaction_date IS NULL THEN 'score'
        WHEN transaction_date < '2025-01-01' THEN 'train'
        ELSE 'test'
    END AS split,
    won
FROM (
    SELECT *, CASE lower(transaction_status) WHEN 'won' THEN true WHEN 'lost' THEN false END AS won
    FROM {{transaction_merge}}
    WHERE lower(transaction_type) = 'opportunity'
)
