-- The whole rollup of the events.
SELECT * FROM stream_rollup
