-- All classes with their order.
SELECT priority_class, cs_class AS level FROM tier_rules UNION ALL SELECT 'No Status', 0
