-- uses: basket_summary, clean_households
SELECT household_id, count(*) AS total_trips, sum(total_spend) AS total_spend,
       avg(item_count) AS avg_basket_size, avg(total_spend) AS avg_basket_spend,
       first(store_id ORDER BY visits DESC, store_id) AS favorite_store,
       min(transaction_date) AS first_visit, max(transaction_date) AS last_visit,
       max(transaction_date) - min(transaction_date) AS days_active, loyalty_tier, household_size
FROM (
    SELECT *, count(store_id) OVER (PARTITION BY household_id, store_id) AS visits
    FROM basket_summary
) LEFT JOIN clean_households USING (household_id)
GROUP BY household_id, loyalty_tier, household_size
