-- Median recency, frequency and spend.
SELECT CAST(median(recency) AS DOUBLE) AS recency, CAST(median(frequency) AS DOUBLE) AS frequency,
       median(monetary) AS monetary
FROM customers
