-- Cost of every subscriber's usage on each plan, the plan that would have cost least, and what it saves.
WITH per_plan AS (
    SELECT u.user_id, s.tariff, p.plan_name, COUNT(*) AS months,
           SUM(p.rub_monthly_fee + greatest(0, u.minutes - p.minutes_included) * p.rub_per_minute
               + greatest(0, u.messages - p.messages_included) * p.rub_per_message
               + ceil(greatest(0, u.mb_used - p.mb_per_month_included) / 1024.0) * p.rub_per_gb)::BIGINT AS cost
    FROM ($usage) u JOIN subscribers s USING (user_id) CROSS JOIN plans p GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cost, plan_name <> tariff, plan_name) AS place FROM per_plan
)
SELECT own.user_id, own.tariff, own.months, own.cost AS paid, best.plan_name AS best_plan, best.cost AS best_cost,
       own.cost - best.cost AS saving
FROM per_plan own JOIN ranked best ON best.user_id = own.user_id AND best.place = 1
WHERE own.tariff = own.plan_name
