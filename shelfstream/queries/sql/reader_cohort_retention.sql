WITH cohorts AS (
    SELECT login, date_trunc('month', min(logged_at))::DATE AS cohort_month FROM reader_loans GROUP BY login
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohorts
)
SELECT cohort_month, date_diff('month', cohort_month, logged_at::DATE)::INTEGER AS months_since, cohort_size,
       count(DISTINCT login) AS n_active, n_active / cohort_size AS retention
FROM reader_loans JOIN sized USING (login)
GROUP BY cohort_month, months_since, cohort_size
