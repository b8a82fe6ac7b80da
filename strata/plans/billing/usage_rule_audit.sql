-- Usage rows breaking integrity rules against the subscriber table.
WITH c AS (SELECT COUNT(*) AS total_rows,
                  COUNT(*) FILTER (WHERE s.user_id IS NULL) AS unknown_user,
                  COUNT(*) FILTER (WHERE x.call_date < s.reg_date) AS before_registration,
                  COUNT(*) FILTER (WHERE s.churn_date IS NOT NULL AND x.call_date > s.churn_date) AS after_churn,
                  COUNT(*) FILTER (WHERE x.duration = 0) AS zero_usage
           FROM calls x LEFT JOIN subscribers s USING (user_id)),
m AS (SELECT COUNT(*) AS total_rows,
             COUNT(*) FILTER (WHERE s.user_id IS NULL) AS unknown_user,
             COUNT(*) FILTER (WHERE x.message_date < s.reg_date) AS before_registration,
             COUNT(*) FILTER (WHERE s.churn_date IS NOT NULL AND x.message_date > s.churn_date) AS after_churn
      FROM messages x LEFT JOIN subscribers s USING (user_id)),
se AS (SELECT COUNT(*) AS total_rows,
              COUNT(*) FILTER (WHERE s.user_id IS NULL) AS unknown_user,
              COUNT(*) FILTER (WHERE x.session_date < s.reg_date) AS before_registration,
              COUNT(*) FILTER (WHERE s.churn_date IS NOT NULL AND x.session_date > s.churn_date) AS after_churn,
              COUNT(*) FILTER (WHERE x.mb_used = 0) AS zero_usage
       FROM sessions x LEFT JOIN subscribers s USING (user_id)),
l AS (SELECT 'calls' AS table_name, rule, violations, total_rows
      FROM c UNPIVOT (violations FOR rule IN (unknown_user, before_registration, after_churn, zero_usage))
      UNION ALL
      SELECT 'messages', rule, violations, total_rows
      FROM m UNPIVOT (violations FOR rule IN (unknown_user, before_registration, after_churn))
      UNION ALL
      SELECT 'sessions', rule, violations, total_rows
      FROM se UNPIVOT (violations FOR rule IN (unknown_user, before_registration, after_churn, zero_usage)))
SELECT table_name, rule, violations, total_rows, violations::DOUBLE / total_rows AS share FROM l
