-- uses: basket_summary
WITH months AS (
    SELECT household_id, unnest(generate_series(
        date_trunc('month', min(transaction_date)),
        (SELECT max(transaction_date) FROM basket_summary), INTERVAL 1 MONTH))::DATE AS month_start
    FROM basket_summary GROUP BY household_id
), past AS (
    SELECT *, date_diff('month', transaction_date, month_start) AS age
    FROM months JOIN basket_summary USING (household_id)
    WHERE age >= 0
)
SELECT household_id, month_start,
       count(*) FILTER (age = 0) AS trips, coalesce(sum(total_spend) FILTER (age = 0), 0) AS spend,
       count(*) FILTER (age < 3) AS trips_3m, coalesce(sum(total_spend) FILTER (age < 3), 0) AS spend_3m,
       last_day(month_start) - max(transaction_date) AS days_since_last
FROM past
GROUP BY household_id, month_start
