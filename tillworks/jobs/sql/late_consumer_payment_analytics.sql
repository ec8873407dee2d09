-- The hundred mechanisms with the most revenue.
SELECT (row_number() OVER (ORDER BY round(sum(amount), 2) DESC, mechanism))::INT AS revenue_rank,
       mechanism,
       count(*) AS event_count,
       sum(amount)::DOUBLE AS revenue
FROM sale_events
GROUP BY mechanism
QUALIFY revenue_rank <= 100
