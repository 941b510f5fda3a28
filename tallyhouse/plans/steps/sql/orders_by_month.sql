-- uses: current_orders
SELECT salesorderid, orderdate, customerid, totaldue, strftime(orderdate, '%Y%m') AS month FROM current_orders
