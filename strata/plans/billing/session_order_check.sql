-- Steps back in time between neighbouring rows of the session export.
WITH steps AS (
    SELECT unnamed_0, lag(session_date) OVER (ORDER BY unnamed_0) - session_date AS back FROM sessions
)
SELECT COUNT(*) AS sessions, COUNT(*) FILTER (back > 0) AS steps_back, MIN(unnamed_0) FILTER (back > 0) AS first_step_back,
       coalesce(MAX(back) FILTER (back > 0), 0)::INT AS longest_step_days, COUNT(*) FILTER (back > 0) = 0 AS in_order
FROM steps
