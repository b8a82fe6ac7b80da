-- Subscribers without any usage row.
SELECT user_id, tariff, reg_date, churn_date FROM subscribers
WHERE user_id NOT IN (SELECT user_id FROM calls UNION SELECT user_id FROM messages UNION SELECT user_id FROM sessions)
