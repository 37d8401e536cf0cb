-- uses: clean_transactions, clean_products
SELECT lines.*, department, category, brand, unit_price, quantity * unit_price AS line_total,
       dayname(transaction_date) AS day_of_week, isodow(transaction_date) > 5 AS is_weekend,
       household_id || '_' || strftime(transaction_date, '%Y-%m-%d') AS basket_id
FROM clean_transactions AS lines LEFT JOIN clean_products USING (product_id)
