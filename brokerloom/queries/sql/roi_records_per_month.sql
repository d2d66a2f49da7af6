-- Pages and records per month and in total.
WITH months AS (
    SELECT strftime(day, '%Y-%m') AS label, min(day) AS first_day, max(day) AS last_day
    FROM {{days: DATE '2024-10-01', DATE '2025-05-31'}}
    GROUP BY label
),
fetched AS (SELECT month_year AS label, count(*) AS pages FROM roi_pages GROUP BY label),
parsed AS (
    SELECT month AS label, count(*) AS records, count(*) - count(reason) AS kept FROM {{roi_records}} GROUP BY label
)
SELECT
    coalesce(label, 'total') AS month,
    min(first_day) || 'T00:00:00.000+03:00' AS period_start, max(last_day) || 'T23:59:59.000+03:00' AS period_end,
    coalesce(sum(pages), 0)::BIGINT AS page_count, coalesce(sum(records), 0)::BIGINT AS record_count,
    coalesce(sum(kept), 0)::BIGINT AS kept_count
FROM months LEFT JOIN fetched USING (label) LEFT JOIN parsed USING (label)
GROUP BY ROLLUP (label)
