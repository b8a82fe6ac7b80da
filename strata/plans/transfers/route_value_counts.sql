-- Frequency and share of each canonical currency route.
SELECT upper(trim(currency_route)) AS route, COUNT(*) AS transfers,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER () AS share
FROM transfers WHERE currency_route IS NOT NULL GROUP BY 1
