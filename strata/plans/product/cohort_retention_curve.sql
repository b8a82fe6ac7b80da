-- Retention per cohort and day after its start: active users over the start-day size.
WITH act AS ($cohorts),
size AS (SELECT product, start_date, active_users AS cohort_size FROM act WHERE event_date = start_date)
SELECT a.product, a.start_date, datediff('day', a.start_date, a.event_date) AS day_n, s.cohort_size,
       a.active_users, a.active_users / s.cohort_size AS retention
FROM act a JOIN size s USING (product, start_date)
