-- uses: clean_transactions
WITH totals AS (
    SELECT household_id, max(max(transaction_date)) OVER () - max(transaction_date) AS recency_days,
           count(DISTINCT transaction_date) AS total_trips, coalesce(sum(sales_amount), 0) AS total_spend
    FROM clean_transactions GROUP BY household_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY total_trips) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY round(total_spend, 2)) - 1) // count(*) OVER ())::INT AS m_score
FROM totals
