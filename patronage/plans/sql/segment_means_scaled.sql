-- Segment means rescaled per column to 0..1 across segments.
WITH m AS (
    SELECT segment,
           round_even(avg(recency) * 10, 0) / 10 AS recency,
           round_even(avg(frequency) * 10, 0) / 10 AS frequency,
           round_even(CAST(sum(CAST(monetary AS DECIMAL(18, 4))) AS DOUBLE) / count(*) * 10, 0) / 10 AS monetary,
           round_even(CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4))) AS DOUBLE) / count(*) * 10, 0) / 10
               AS predicted_clv,
           round_even(CAST(sum(CAST(health_score AS DECIMAL(18, 4))) AS DOUBLE) / count(*) * 10, 0) / 10
               AS health_score
    FROM customers GROUP BY segment
)
SELECT segment,
       (recency - min(recency) OVER ()) / (max(recency) OVER () - min(recency) OVER () + 1e-9) AS recency,
       (frequency - min(frequency) OVER ()) / (max(frequency) OVER () - min(frequency) OVER () + 1e-9)
           AS frequency,
       (monetary - min(monetary) OVER ()) / (max(monetary) OVER () - min(monetary) OVER () + 1e-9) AS monetary,
       (predicted_clv - min(predicted_clv) OVER ())
           / (max(predicted_clv) OVER () - min(predicted_clv) OVER () + 1e-9) AS predicted_clv,
       (health_score - min(health_score) OVER ())
           / (max(health_score) OVER () - min(health_score) OVER () + 1e-9) AS health_score
FROM m
