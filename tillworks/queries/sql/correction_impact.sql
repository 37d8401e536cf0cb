-- uses: valid_order_lines
WITH states AS (
    SELECT *, (household_id, quantity, unit_price, discount, transaction_date) AS line,
           (household_id, date_trunc('week', transaction_date)) AS place,
           coalesce(round(line_total * 100), 0) AS cents
    FROM valid_order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id, batch_date ORDER BY row_no) = 1
), steps AS (
    SELECT batch_date, row_number() OVER in_time = 1 AS is_new,
           line IS DISTINCT FROM lag(line) OVER in_time AS differs,
           place IS DISTINCT FROM lag(place) OVER in_time AS moves,
           cents - coalesce(lag(cents) OVER in_time, 0) AS change
    FROM states
    WINDOW in_time AS (PARTITION BY order_id, product_id ORDER BY batch_date NULLS FIRST)
)
SELECT batch_date, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new AND differs) AS changed,
       count(*) FILTER (NOT is_new AND NOT differs) AS unchanged,
       count(*) FILTER (NOT is_new AND moves) AS moved,
       sum(change) / 100 AS spend_change
FROM steps
WHERE batch_date IS NOT NULL
GROUP BY batch_date
