-- Per tariff and month: subscribers with usage, revenue and its fee and overage parts.
WITH rev AS (
    SELECT sub.tariff, u.month, p.rub_monthly_fee AS fee_revenue,
           greatest(0, u.minutes - p.minutes_included) * p.rub_per_minute AS minutes_revenue,
           greatest(0, u.messages - p.messages_included) * p.rub_per_message AS messages_revenue,
           ceil(greatest(0, u.mb_used - p.mb_per_month_included) / 1024.0) * p.rub_per_gb AS internet_revenue
    FROM ($usage) u JOIN subscribers sub ON sub.user_id = u.user_id JOIN plans p ON p.plan_name = sub.tariff
)
SELECT tariff, month, COUNT(*) AS subscribers,
       SUM(fee_revenue + minutes_revenue + messages_revenue + internet_revenue)::BIGINT AS revenue,
       SUM(fee_revenue)::BIGINT AS fee_revenue, SUM(minutes_revenue)::BIGINT AS minutes_revenue,
       SUM(messages_revenue)::BIGINT AS messages_revenue, SUM(internet_revenue)::BIGINT AS internet_revenue,
       (SUM(minutes_revenue + messages_revenue + internet_revenue)
        / SUM(fee_revenue + minutes_revenue + messages_revenue + internet_revenue))::DOUBLE AS overage_share
FROM rev GROUP BY 1, 2
