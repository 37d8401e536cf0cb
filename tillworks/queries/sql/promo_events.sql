-- uses: product_weeks
WITH runs AS (
    SELECT product_id, min(week_start) AS start_week, count(*) AS week_count, sum(units)::BIGINT AS units
    FROM (
        SELECT *, week_start - 7 * (row_number() OVER (PARTITION BY product_id ORDER BY week_start))::INT AS run
        FROM product_weeks WHERE promoted
    )
    GROUP BY product_id, run
), baselines AS (
    SELECT product_id, start_week, avg(coalesce(units, 0)) AS baseline_units
    FROM (SELECT product_id, start_week, start_week - unnest([7, 14, 21, 28]) AS week_start FROM runs)
    LEFT JOIN product_weeks USING (product_id, week_start)
    WHERE promoted IS NOT TRUE AND week_start >= (SELECT min(week_start) FROM product_weeks)
    GROUP BY product_id, start_week
)
SELECT *, units - week_count * baseline_units AS incremental_units
FROM runs LEFT JOIN baselines USING (product_id, start_week)
