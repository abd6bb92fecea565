-- Lifetime value per customer.
SELECT customer_id, p_alive, predicted_clv, predicted_profit, historical_value FROM customers
