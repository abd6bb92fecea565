-- Equal-count RFM scores per customer.
SELECT customer_id, r_score, f_score, m_score, rfm_score FROM customers
