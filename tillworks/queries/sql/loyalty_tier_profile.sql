-- uses: household_summary, clean_households
SELECT members.loyalty_tier, members.household_size, count(*) AS household_count,
       count(total_trips) AS shopper_count, coalesce(sum(total_trips), 0)::BIGINT AS total_trips,
       coalesce(sum(total_spend), 0) AS total_spend, median(total_spend) AS median_spend
FROM clean_households AS members FULL JOIN household_summary USING (household_id)
GROUP BY members.loyalty_tier, members.household_size
