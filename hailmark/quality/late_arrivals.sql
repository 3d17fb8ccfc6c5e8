-- Builds on: decoded_trips
WITH delays AS (
    SELECT year_month,
        date_diff('month', month_start, try_strptime(file_month, '%Y%m'))::INTEGER AS delay_months,
        count(*) AS trips
    FROM decoded_trips
    WHERE year_month IS NOT NULL AND source_year IS NOT NULL
        AND left(file_month, 4) = year_text
        AND regexp_full_match(substr(file_month, 5), '0[1-9]|1[0-2]')
    GROUP BY ALL
)
SELECT *,
    100 * sum(trips) OVER (PARTITION BY year_month ORDER BY delay_months)
        / sum(trips) OVER (PARTITION BY year_month) AS complete_pct
FROM delays
