-- uses: enrich_transactions
WITH lines AS (
    SELECT [store_id] AS store, date_trunc('month', transaction_date)::DATE AS month_start,
           [department] AS department, row_no
    FROM enrich_transactions
), shares AS (
    SELECT store, month_start, department, (sum(count(row_no)) OVER w)::BIGINT AS line_count,
           (count(row_no) + 1) / (line_count + count(*) OVER w) AS share
    FROM (SELECT DISTINCT store, month_start FROM lines)
    CROSS JOIN (SELECT DISTINCT department FROM lines)
    LEFT JOIN lines USING (store, month_start, department)
    GROUP BY store, month_start, department
    WINDOW w AS (PARTITION BY store, month_start)
)
SELECT p.store[1] AS store_id, p.month_start, p.line_count, q.line_count AS previous_count,
       sum((p.share - q.share) * ln(p.share / q.share)) AS drift
FROM shares p
JOIN shares q ON p.store = q.store AND p.department = q.department
             AND p.month_start = q.month_start + INTERVAL 1 MONTH
GROUP BY ALL
