-- uses: segmented_orders
SELECT order_id, created_at, risk_segment, economic_segment, spatial_segment, training_segment, three_way_segment,
    live_segment
FROM segmented_orders
