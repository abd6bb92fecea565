-- Mean spend of the most frequent buyers over that of the least frequent.
WITH q AS (
    SELECT quantile_cont(frequency, 0.25) AS q1, quantile_cont(frequency, 0.75) AS q3,
           min(frequency) = max(frequency) AS same
    FROM customers
), m AS (
    SELECT q1, q3, same,
           avg(monetary) FILTER (WHERE frequency >= q3) AS high_mean,
           avg(monetary) FILTER (WHERE frequency <= q1) AS low_mean
    FROM customers, q GROUP BY q1, q3, same
)
SELECT CAST(q1 AS DOUBLE) AS q1, CAST(q3 AS DOUBLE) AS q3, high_mean, low_mean,
       CASE WHEN same THEN NULL ELSE high_mean / greatest(low_mean, 1.0) END AS lift
FROM m
