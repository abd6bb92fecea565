-- Log-transformed, z-scored customer features (population deviation; constant columns give 0).
WITH logs AS (
    SELECT customer_id, ln(1 + recency) AS r, ln(1 + frequency) AS f, ln(1 + monetary) AS m,
           ln(1 + predicted_clv) AS c, ln(1 + health_score) AS h
    FROM customers
), s AS (
    SELECT avg(r) AS mr, stddev_pop(r) AS sr, avg(f) AS mf, stddev_pop(f) AS sf, avg(m) AS mm,
           stddev_pop(m) AS sm, avg(c) AS mc, stddev_pop(c) AS sc, avg(h) AS mh, stddev_pop(h) AS sh
    FROM logs
)
SELECT customer_id,
       CASE WHEN sr > 0 THEN (r - mr) / sr ELSE 0.0 END AS z_recency,
       CASE WHEN sf > 0 THEN (f - mf) / sf ELSE 0.0 END AS z_frequency,
       CASE WHEN sm > 0 THEN (m - mm) / sm ELSE 0.0 END AS z_monetary,
       CASE WHEN sc > 0 THEN (c - mc) / sc ELSE 0.0 END AS z_clv,
       CASE WHEN sh > 0 THEN (h - mh) / sh ELSE 0.0 END AS z_health
FROM logs, s
