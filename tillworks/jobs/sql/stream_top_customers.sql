-- Each month's 25 customers with the most revenue.
SELECT event_month,
       (row_number() OVER (PARTITION BY event_month ORDER BY round(sum(amount), 2) DESC, customer))::INT
           AS revenue_rank,
       customer AS customer_id,
       count(*) AS event_count,
       sum(amount)::DOUBLE AS revenue
FROM (SELECT *, coalesce(nullif(customer_id, ''), 'Unknown') AS customer FROM timed_events)
GROUP BY event_month, customer
QUALIFY revenue_rank <= 25
