-- Every order once, at its highest revision.
SELECT * FROM raw_order_header
QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY revisionnumber DESC) = 1
