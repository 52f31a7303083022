SELECT * FROM current_order_lines
