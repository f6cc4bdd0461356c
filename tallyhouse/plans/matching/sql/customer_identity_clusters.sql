WITH RECURSIVE holders AS MATERIALIZED {{name_holders}},
reachable (customer_nsid, other) AS (
    SELECT customer_nsid, customer_nsid FROM raw_customer WHERE customer_nsid IS NOT NULL
    UNION
    SELECT r.customer_nsid, b.customer_nsid
    FROM reachable r JOIN holders a ON a.customer_nsid = r.other JOIN holders b USING (key)
)
SELECT customer_nsid, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
