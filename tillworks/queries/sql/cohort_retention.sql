-- uses: clean_transactions
WITH cohorts AS (
    SELECT household_id, date_trunc('month', min(transaction_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM clean_transactions GROUP BY household_id
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INT AS months_since,
       cohort_size, count(DISTINCT household_id) AS active_households,
       active_households / cohort_size AS retention, coalesce(sum(sales_amount), 0) AS spend
FROM clean_transactions JOIN cohorts USING (household_id)
GROUP BY cohort_month, months_since, cohort_size
