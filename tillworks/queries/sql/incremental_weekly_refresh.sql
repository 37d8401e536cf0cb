-- uses: household_weekly, fact_upsert
WITH later AS (
    SELECT household_id, date_trunc('week', transaction_date)::DATE AS week_start,
           coalesce(sum(line_total), 0) AS total_spend, count(DISTINCT order_id) AS order_count,
           coalesce(sum(quantity), 0)::BIGINT AS item_count, item_count / order_count AS avg_basket_size,
           count(DISTINCT category) AS category_count
    FROM fact_upsert LEFT JOIN dim_products USING (product_id)
    GROUP BY household_id, week_start
)
SELECT household_id, week_start,
       CASE WHEN a.order_count IS NULL THEN 'insert' WHEN b.order_count IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       a.total_spend AS old_spend, b.* EXCLUDE (household_id, week_start)
FROM household_weekly a FULL JOIN later b USING (household_id, week_start)
WHERE (a.order_count, a.item_count, a.category_count, round(a.total_spend, 2)) IS DISTINCT FROM
      (b.order_count, b.item_count, b.category_count, round(b.total_spend, 2))
