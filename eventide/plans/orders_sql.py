"""Reference SQL (DuckDB dialect) for the ``order_feed`` jobs."""

SESSION_ORDER_PAIRS = r"""
WITH o AS (SELECT * FROM order_feed WHERE user_id IS NOT NULL),
s AS (
  SELECT *, CASE WHEN epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER w) <= 5000000 THEN 0 ELSE 1 END AS brk
  FROM o WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, order_seq)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY arrival_ts, order_seq ROWS UNBOUNDED PRECEDING) AS sid
      FROM s)
SELECT a.user_id, a.order_seq AS a_seq, b.order_seq AS b_seq, a.amount AS a_amount, b.amount AS b_amount
FROM g a JOIN g b ON a.user_id = b.user_id AND a.sid = b.sid
WHERE a.stream = 'A' AND b.stream = 'B'
"""

ORDER_UNION = r"""
SELECT user_id, product, amount, order_seq, stream FROM order_feed WHERE stream = 'A' AND amount > 2
UNION ALL
SELECT user_id, product, amount, order_seq, stream FROM order_feed WHERE stream = 'B' AND amount < 2
"""

PRODUCT_TOTALS_AFTER_EACH_ORDER = r"""
WITH o AS (SELECT order_seq, arrival_ts, product, amount::BIGINT AS amount FROM order_feed
           WHERE product IS NOT NULL AND amount IS NOT NULL),
r AS (SELECT *, sum(amount) OVER (PARTITION BY product ORDER BY arrival_ts, order_seq ROWS UNBOUNDED PRECEDING) AS pt
      FROM o),
j AS (
  SELECT a.order_seq, b.product, arg_max(b.pt, {'t': b.arrival_ts, 's': b.order_seq}) AS tot
  FROM o a JOIN r b ON b.arrival_ts < a.arrival_ts OR (b.arrival_ts = a.arrival_ts AND b.order_seq <= a.order_seq)
  GROUP BY a.order_seq, b.product)
SELECT order_seq, map_from_entries(list({'k': product, 'v': tot})) AS totals, sum(tot)::BIGINT AS grand_total
FROM j GROUP BY order_seq
"""

PRODUCT_TOTALS = r"""
WITH p AS (SELECT product, sum(amount::BIGINT) AS s FROM order_feed
           WHERE product IS NOT NULL AND amount IS NOT NULL GROUP BY product)
SELECT map_from_entries(list({'k': product, 'v': s})) AS totals, sum(s)::BIGINT AS grand_total FROM p
"""
