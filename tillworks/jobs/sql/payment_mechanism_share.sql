-- Totals and share per mechanism.
SELECT mechanism,
       CASE upper(trim(mechanism, ' ')) WHEN 'UPI' THEN 'UPI (Unified Payments Interface)'
                                        WHEN 'COD' THEN 'COD (Cash on Delivery)'
                                        ELSE mechanism END AS display_label,
       count(*) AS order_count,
       sum(amount)::DOUBLE AS revenue,
       coalesce(100 * revenue / nullif(sum(sum(amount)) OVER (), 0), 0) AS share_pct,
       revenue / order_count AS avg_order_value
FROM sales
GROUP BY 1
