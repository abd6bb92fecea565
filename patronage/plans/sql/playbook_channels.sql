-- One row per playbook row and channel.
WITH t AS (SELECT DISTINCT segment FROM customers),
rules AS (
    SELECT t.segment, coalesce(r.position, (SELECT max(position) + 1 FROM playbook_rules)) AS position,
           coalesce(r.strategy, o.strategy) AS strategy, coalesce(r.channels, o.channels) AS channels
    FROM t LEFT JOIN playbook_rules r USING (segment)
    CROSS JOIN (SELECT * FROM playbook_rules WHERE segment = 'Other') o
)
SELECT segment, CAST(position AS INTEGER) AS position, strategy,
       CAST(generate_subscripts(string_split(channels, ','), 1) AS INTEGER) AS channel_position,
       trim(unnest(string_split(channels, ','))) AS channel
FROM rules
