-- Balanced class weights of the toxicity label.
SELECT toxic, COUNT(*) AS rows,
       SUM(COUNT(*)) OVER () / (COUNT(*) OVER () * COUNT(*)) AS weight
FROM labels WHERE toxic IS NOT NULL GROUP BY toxic
