-- Each customer's count and revenue by the three models.
WITH models (model, customer_id, amount) AS (
    SELECT 'batch', customer_id, amount FROM matched_sales
    UNION ALL SELECT 'stream', customer_id, amount FROM sale_events
    UNION ALL SELECT 'service', customer_id, amount FROM sales
)
SELECT customer_id,
       nullif(count(*) FILTER (model = 'batch'), 0) AS batch_count,
       (sum(amount) FILTER (model = 'batch'))::DOUBLE AS batch_revenue,
       nullif(count(*) FILTER (model = 'stream'), 0) AS stream_count,
       (sum(amount) FILTER (model = 'stream'))::DOUBLE AS stream_revenue,
       nullif(count(*) FILTER (model = 'service'), 0) AS service_count,
       (sum(amount) FILTER (model = 'service'))::DOUBLE AS service_revenue,
       coalesce(batch_count = stream_count AND round(batch_revenue, 2) = round(stream_revenue, 2)
                AND batch_count = service_count AND round(batch_revenue, 2) = round(service_revenue, 2), false) AS agree
FROM models
GROUP BY 1
