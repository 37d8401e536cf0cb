-- The required columns of each dataset, in order, with their types.
SELECT *, CASE WHEN column_name IN ('quantity', 'household_size') THEN 'int'
               WHEN column_name IN ('sales_amount', 'unit_price', 'price', 'discount') THEN 'float'
               ELSE 'str' END AS kind
FROM (
    SELECT dataset, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM (VALUES
        ('transactions', ['transaction_id', 'household_id', 'product_id', 'store_id',
                          'transaction_date', 'quantity', 'sales_amount']),
        ('products', ['product_id', 'product_name', 'department', 'category', 'brand', 'unit_price']),
        ('households', ['household_id', 'loyalty_tier', 'household_size', 'zip_code']),
        ('order_lines', ['order_id', 'household_id', 'product_id', 'quantity', 'price', 'discount',
                         'order_timestamp']),
        ('catalog', ['product_id', 'product_name', 'category', 'subcategory', 'brand'])
    ) AS declared(dataset, names)
)
