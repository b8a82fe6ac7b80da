-- Equal-width histogram of monthly billed minutes per tariff, 20 bins.
WITH v AS (SELECT sub.tariff, SUM(ceil(duration))::BIGINT AS minutes
           FROM calls JOIN subscribers sub USING (user_id)
           GROUP BY calls.user_id, date_trunc('month', call_date), sub.tariff),
b AS (SELECT tariff, MIN(minutes) AS lo, MAX(minutes) AS hi, (MAX(minutes) - MIN(minutes)) / $bins AS w
      FROM v GROUP BY tariff),
g AS (SELECT tariff, lo, hi, w, UNNEST(range(1, $bins + 1)) AS bin FROM b),
c AS (SELECT v.tariff, CASE WHEN b.w = 0 THEN 1
                            ELSE least(floor((v.minutes - b.lo) / b.w) + 1, $bins) END AS bin, COUNT(*) AS n
      FROM v JOIN b USING (tariff) GROUP BY 1, 2)
SELECT g.tariff, CAST(g.bin AS INTEGER) AS bin, (g.lo + (g.bin - 1) * g.w)::DOUBLE AS lo,
       (CASE WHEN g.bin = $bins THEN g.hi ELSE g.lo + g.bin * g.w END)::DOUBLE AS hi,
       COALESCE(c.n, 0) AS count
FROM g LEFT JOIN c ON c.tariff = g.tariff AND c.bin = g.bin
