-- A record is archived if there is a group, and every group has committed a later offset in its partition.
SELECT if((SELECT count(DISTINCT consumer_group) FROM group_offsets AS g
           WHERE g.log_partition = r.log_partition AND committed_offset > log_offset)
          = (SELECT nullif(count(DISTINCT consumer_group), 0) FROM group_offsets), 'archive', 'live') AS store,
       log_partition,
       coalesce(strftime(happened_at, '%Y-%m'), 'unknown') AS event_month,
       count(*) AS record_count,
       min(log_offset) AS first_offset,
       max(log_offset) AS last_offset,
       sum(strlen(payload))::BIGINT AS payload_bytes
FROM log_records AS r
GROUP BY store, log_partition, event_month
