-- uses: clean_orders
WITH counts AS (
    SELECT count(*) AS total_rows,
        count(*) - count(order_id) AS null_order_id,
        count(*) - count(created_at) AS null_created_at,
        count(*) - count(delivered_at) AS null_delivered_at,
        count(*) - count(expected_delivery_time) AS null_expected_delivery_time,
        count(order_id) - count(DISTINCT order_id) AS repeated_order_id,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_orders)) AS repeated_row,
        count(*) - count(sender_lat + sender_lng + receiver_lat + receiver_lng) AS null_coordinates,
        count(*) FILTER (NOT (sender_lat BETWEEN 10.4 AND 11.2 AND sender_lng BETWEEN 106.3 AND 107.1
            AND receiver_lat BETWEEN 10.4 AND 11.2 AND receiver_lng BETWEEN 106.3 AND 107.1)) AS outside_city,
        count(*) FILTER (delivered_at <= created_at) AS non_positive_duration,
        count(*) FILTER (delivered_at > created_at + INTERVAL 24 HOUR) AS over_one_day,
        count(*) FILTER (coalesce(shipping_distance, 0) <= 0) AS bad_distance
    FROM clean_orders
)
SELECT check_name, failed_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failed_rows)
