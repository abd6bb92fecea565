-- 30 equal-width bins of recency, frequency and spend.
WITH long AS (
    SELECT 'recency' AS measure, CAST(recency AS DOUBLE) AS v FROM customers
    UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM customers
    UNION ALL SELECT 'monetary', monetary FROM customers
), stats AS (
    SELECT measure, min(v) AS lo, (max(v) - min(v)) / 30.0 AS width FROM long GROUP BY measure
), binned AS (
    SELECT l.measure,
           CASE WHEN s.width = 0 THEN 1 ELSE least(30, CAST(floor((l.v - s.lo) / s.width) AS INTEGER) + 1) END AS bin,
           count(*) AS customers
    FROM long l JOIN stats s USING (measure) GROUP BY ALL
), grid AS (
    SELECT measure, lo, width, CAST(b AS INTEGER) AS bin
    FROM stats, range(1, 31) r(b) WHERE width > 0 OR b = 1
)
SELECT g.measure, g.bin, g.lo + (g.bin - 1) * g.width AS lower, g.lo + g.bin * g.width AS upper,
       coalesce(b.customers, 0) AS customers
FROM grid g LEFT JOIN binned b USING (measure, bin)
