-- A full rebuild, with the events beyond the revenue group's offsets counted as new.
SELECT customer_id,
       count(*) AS txn_count,
       sum(amount)::DOUBLE AS revenue_total,
       revenue_total / txn_count AS revenue_mean,
       coalesce(sum(quantity), 0) AS quantity_total,
       avg(rating) AS rating_mean,
       count(*) FILTER (log_offset >= coalesce(committed_offset, 0)) AS new_events,
       CASE new_events WHEN 0 THEN 'unchanged' WHEN txn_count THEN 'inserted' ELSE 'updated' END AS change_type
FROM sale_events
LEFT JOIN (SELECT * FROM group_offsets WHERE consumer_group = 'revenue') USING (log_partition)
GROUP BY customer_id
