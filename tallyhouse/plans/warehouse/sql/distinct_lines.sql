-- Every order line once.
SELECT DISTINCT * FROM raw_order_detail
