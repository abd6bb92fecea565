-- Headline KPIs over the customer table.
SELECT count(*) AS customers,
       CAST(sum(CAST(monetary AS DECIMAL(18, 4))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4))) AS DOUBLE) AS total_clv,
       CAST(sum(CAST(predicted_clv AS DECIMAL(18, 4))) AS DOUBLE) / count(*) AS mean_clv,
       count(*) FILTER (WHERE segment = 'Champions') AS champions,
       count(*) FILTER (WHERE segment = 'At Risk') AS at_risk,
       CAST(sum(CAST(health_score AS DECIMAL(18, 4))) AS DOUBLE) / count(*) AS mean_health,
       count(DISTINCT segment) AS segments
FROM customers
