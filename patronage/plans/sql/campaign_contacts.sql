-- Customers to reach through each channel of their segment's rule, most valuable first.
WITH ruled AS (
    SELECT c.customer_id, c.segment, c.predicted_clv, r.strategy, r.priority, r.channels
    FROM customers c JOIN playbook_rules r
      ON r.segment = CASE WHEN c.segment IN (SELECT segment FROM playbook_rules) THEN c.segment ELSE 'Other' END
), reached AS (
    SELECT DISTINCT * EXCLUDE (channels, part), trim(part) AS channel
    FROM (SELECT *, unnest(string_split(channels, ',')) AS part FROM ruled)
    WHERE trim(part) <> ''
)
SELECT channel, row_number() OVER (PARTITION BY channel ORDER BY predicted_clv DESC, customer_id) AS place,
       customer_id, segment, predicted_clv, strategy, priority
FROM reached
