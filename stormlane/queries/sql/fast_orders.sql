-- uses: segmented_orders
SELECT * FROM segmented_orders WHERE service_type IN ('3h', '5h')
