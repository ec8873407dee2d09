-- One entry per event.
SELECT log_partition, log_offset, event_id, payload FROM sale_events
