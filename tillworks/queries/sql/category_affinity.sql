-- uses: enrich_order_lines
WITH spends AS (
    SELECT household_id, category, coalesce(sum(line_total), 0) AS spend,
           sum(spend) OVER (PARTITION BY household_id) AS of_household,
           sum(spend) OVER (PARTITION BY category) AS of_category, sum(spend) OVER () AS of_all
    FROM enrich_order_lines
    WHERE category IS NOT NULL
    GROUP BY household_id, category
)
SELECT household_id, category, spend,
       CASE WHEN round(of_household, 2) <> 0 THEN spend / of_household END AS household_share,
       CASE WHEN round(of_all, 2) <> 0 THEN of_category / of_all END AS overall_share,
       CASE WHEN round(of_category, 2) <> 0 THEN household_share / overall_share END AS affinity
FROM spends
