-- Size and mean recency, frequency, spend and CLV per rule segment.
SELECT segment AS cluster, count(*) AS size, round_even(avg(recency) * 10, 0) / 10 AS recency,
       round_even(avg(frequency) * 10, 0) / 10 AS frequency, round_even(avg(monetary) * 10, 0) / 10 AS monetary,
       round_even(avg(predicted_clv) * 10, 0) / 10 AS predicted_clv
FROM customers GROUP BY segment
