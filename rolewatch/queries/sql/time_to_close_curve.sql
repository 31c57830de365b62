WITH spans AS (
    SELECT role_category, days_span, is_active FROM role_lifecycle JOIN role_salary_basis USING (posting_key)
), closings AS (
    SELECT role_category, step.days_span, count(*) AS at_risk,
           count(*) FILTER (spans.days_span = step.days_span AND NOT is_active) AS closed
    FROM (SELECT DISTINCT role_category, days_span FROM spans WHERE NOT is_active) AS step
    JOIN spans USING (role_category)
    WHERE spans.days_span >= step.days_span
    GROUP BY ALL
)
SELECT *, list_product(list(1 - closed / at_risk) OVER (PARTITION BY role_category ORDER BY days_span)) AS still_open
FROM closings
