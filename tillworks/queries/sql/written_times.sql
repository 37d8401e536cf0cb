-- Every date text of the feeds, with the day and the clock time written in it.
WITH texts AS (
    SELECT transaction_date AS text FROM raw_transactions
    UNION SELECT order_timestamp FROM raw_order_lines
    UNION SELECT order_timestamp FROM order_corrections
    UNION SELECT week_start FROM promo_calendar
), halves AS (
    SELECT text, unnest(regexp_extract(
        regexp_replace(text, $PADDING, '', 'g'),
        '(?s)^(.*?)(?:[ T]([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.\d+)?)?(?:Z|[+-]\d\d:\d\d)?)?\z',
        ['written', 'h', 'm', 's']))
    FROM texts
), days AS (
    SELECT *, CASE
        WHEN regexp_full_match(written, '\d{4}-\d\d?-\d\d?') THEN try_strptime(written, '%Y-%m-%d')
        WHEN regexp_full_match(written, '\d{4}/\d\d?/\d\d?') THEN try_strptime(written, '%Y/%m/%d')
        WHEN regexp_full_match(written, '\d{8}') THEN try_strptime(written, '%Y%m%d')
        WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}')
            THEN coalesce(try_strptime(written, '%m/%d/%Y'), try_strptime(written, '%d/%m/%Y'))
        WHEN regexp_full_match(written, '\d\d?/\d\d?/\d\d')
            THEN try_strptime(written[:-3] || '20' || written[-2:], '%m/%d/%Y')
        WHEN regexp_full_match(written, '[A-Za-z]+ \d\d?, \d{4}')
            THEN coalesce(try_strptime(written, '%b %d, %Y'), try_strptime(written, '%B %d, %Y'))
        WHEN regexp_full_match(written, '\d\d? [A-Za-z]+ \d{4}')
            THEN coalesce(try_strptime(written, '%d %b %Y'), try_strptime(written, '%d %B %Y'))
    END AS midnight
    FROM halves
)
SELECT text, midnight::DATE AS day,
       midnight + to_seconds(3600 * ('0' || h)::INT + 60 * ('0' || m)::INT + ('0' || s)::INT) AS sold_at
FROM days
WHERE year(midnight) BETWEEN 1900 AND 2099
