-- Clusters found by passing the smallest id along the links until nothing changes.
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email ' || lower(trim(email, ' ')) AS contact FROM first_customers WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT customer_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM first_customers
    WHERE regexp_matches(phone, '[1-9]')
), clusters (customer_id, cluster_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM first_customers
    UNION ALL
    SELECT customer_id, min(offered)
    FROM (SELECT contact, min(cluster_id) AS offered FROM clusters JOIN contacts USING (customer_id) GROUP BY 1)
    JOIN contacts USING (contact)
    JOIN recurring.clusters AS so_far USING (customer_id)
    WHERE offered < so_far.cluster_id
    GROUP BY 1
)
SELECT customer_id, cluster_id,
       count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       coalesce(sum(revenue) OVER (PARTITION BY cluster_id), 0)::DOUBLE AS cluster_revenue
FROM clusters
LEFT JOIN (SELECT customer_id, sum(amount) AS revenue FROM sales GROUP BY 1) USING (customer_id)
