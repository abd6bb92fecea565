-- Recency, frequency, spend and tenure as of 2024-07-01 00:00:00.
SELECT customer_id,
       CAST(floor((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(last_purchase)) / 86400000000.0)
            AS BIGINT) AS recency,
       frequency, monetary, first_purchase, last_purchase,
       greatest(1, CAST(floor((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(first_purchase))
                              / 86400000000.0) AS BIGINT)) AS tenure
FROM customers
