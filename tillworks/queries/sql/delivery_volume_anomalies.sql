WITH calendar AS (
    SELECT unnest(generate_series(min(delivered_on), max(delivered_on), INTERVAL 1 DAY))::DATE AS delivered_on
    FROM raw_transactions
), days AS (
    SELECT delivered_on, count(row_no) AS row_count,
           [lag(row_count, 7) OVER w, lag(row_count, 14) OVER w,
            lag(row_count, 21) OVER w, lag(row_count, 28) OVER w] AS earlier
    FROM calendar LEFT JOIN raw_transactions USING (delivered_on)
    GROUP BY delivered_on
    WINDOW w AS (ORDER BY delivered_on)
)
SELECT delivered_on, row_count,
       CASE WHEN earlier[4] IS NOT NULL THEN list_median(earlier) END AS baseline,
       CASE WHEN baseline IS NULL THEN 'unknown' WHEN row_count > 2 * baseline THEN 'high'
            WHEN 2 * row_count < baseline THEN 'low' ELSE 'normal' END AS flag
FROM days
