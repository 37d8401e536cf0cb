-- uses: enrich_order_lines, household_weekly
SELECT household_id, week_start, category, coalesce(sum(line_total), 0) AS spend,
       CASE WHEN round(total_spend, 2) <> 0 THEN spend / total_spend END AS spend_share
FROM enrich_order_lines JOIN household_weekly USING (household_id, week_start)
GROUP BY household_id, week_start, category, total_spend
