-- Stored order lines with every season the re-delivery covers replaced by the re-delivered lines.
WITH s AS (SELECT DISTINCT season FROM order_redelivery WHERE season IS NOT NULL)
SELECT * FROM order_lines WHERE season IS NULL OR season NOT IN (SELECT season FROM s)
UNION ALL
SELECT * FROM order_redelivery WHERE season IN (SELECT season FROM s)
