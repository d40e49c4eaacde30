"""Reference SQL (DuckDB dialect) for the inventory and stock reports in
``tooltally.plans.stock``, over views named after the landed tables."""

from tooltally.plans.activity_sql import LOANS_SQL
from tooltally.plans.ledger_sql import TYPED_LEDGER_SQL
from tooltally.plans.overdue_sql import INVENTORY_FLAGS_SQL

# Taxonomy without its root row.
TYPES_SQL = "SELECT item_type, parent_type FROM item_types WHERE line_no > (SELECT min(line_no) FROM item_types)"

INGEST_ITEM_TYPES_SQL = TYPES_SQL

# Each type with itself and its direct children.
TYPE_DESCENDANTS_SQL = f"""
SELECT item_type, item_type AS descendant FROM ({TYPES_SQL})
UNION
SELECT parent_type, item_type FROM ({TYPES_SQL}) WHERE parent_type IN (SELECT item_type FROM ({TYPES_SQL}))
"""

# Each type with all descendants and the shortest depth.
TYPE_CLOSURE_SQL = f"""
WITH RECURSIVE t AS ({TYPES_SQL}),
walk(item_type, descendant, depth, path) AS (
  SELECT item_type, item_type, 0, [item_type] FROM t
  UNION ALL
  SELECT w.item_type, t.item_type, w.depth + 1, list_append(w.path, t.item_type)
  FROM walk w JOIN t ON t.parent_type = w.descendant
  WHERE NOT list_contains(w.path, t.item_type))
SELECT item_type, descendant, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY item_type, descendant
"""

TYPES_IN_INVENTORY_SQL = f"""
SELECT DISTINCT item_type FROM ({TYPES_SQL}) WHERE item_type IN (SELECT item_type FROM inventory)
"""

# Reporting label per item.
ITEM_TYPE_LABELS_SQL = """
SELECT i.item_id, i.item_type,
       coalesce((SELECT min(label) FROM type_labels l WHERE l.item_id = i.item_id),
                (SELECT min(label) FROM type_labels l WHERE l.item_id IS NULL AND l.item_type = i.item_type),
                i.item_type) AS label_type
FROM inventory i
"""

ENRICH_LOANS_SQL = f"""
SELECT l.member_id, l.item_id, l.checked_out, l.checked_in, l.due_date, l.renewals, i.name, i.item_type,
       i.disabled, i.in_maintenance, i.shop_use_only, i.wish_list, i.lost_in_shop,
       i.lost_by_member_flag AS lost_by_member, i.not_fixable,
       (SELECT max(estimated_cost) FROM item_costs c WHERE c.item_id = l.item_id) AS estimated_cost
FROM ({LOANS_SQL}) l LEFT JOIN ({INVENTORY_FLAGS_SQL}) i USING (item_id)
"""


def _stock(desc: str) -> str:
    return f"""
    WITH d AS ({desc}), i AS ({INVENTORY_FLAGS_SQL})
    SELECT d.item_type, CAST((SELECT count(*) FROM d d2 WHERE d2.item_type = d.item_type) AS BIGINT) AS types,
           CAST(count(i.item_id) AS BIGINT) AS items,
           CAST(count(i.item_id) FILTER (WHERE i.disabled) AS BIGINT) AS disabled,
           CAST(count(i.item_id) FILTER (WHERE NOT (i.disabled OR i.in_maintenance OR i.wish_list)) AS BIGINT) AS active
    FROM d LEFT JOIN i ON i.item_type = d.descendant GROUP BY d.item_type
    """


ITEM_TYPE_STOCK_SQL = _stock(TYPE_DESCENDANTS_SQL)
ITEM_TYPE_STOCK_FULL_DEPTH_SQL = _stock(f"SELECT item_type, descendant FROM ({TYPE_CLOSURE_SQL})")

# Peak items out per type and its children, with netted simultaneous changes.
PEAK_CONCURRENCY_SQL = f"""
WITH d AS ({TYPE_DESCENDANTS_SQL}),
l AS (SELECT d.item_type, l.checked_out, l.checked_in FROM ({LOANS_SQL}) l
      JOIN inventory i USING (item_id) JOIN d ON d.descendant = i.item_type),
e AS (SELECT item_type, checked_out AS at_ts, 1 AS delta FROM l
      UNION ALL
      SELECT item_type, least(checked_in, checked_out + INTERVAL 175 DAY), -1 FROM l WHERE checked_in IS NOT NULL),
n AS (SELECT item_type, at_ts, sum(delta) AS net FROM e GROUP BY item_type, at_ts),
r AS (SELECT item_type, at_ts, sum(net) OVER (PARTITION BY item_type ORDER BY at_ts ROWS UNBOUNDED PRECEDING) AS out_now FROM n),
p AS (SELECT item_type, max(out_now) AS peak FROM r GROUP BY item_type),
pa AS (SELECT r.item_type, p.peak, min(r.at_ts) AS peak_at FROM r JOIN p ON r.item_type = p.item_type AND r.out_now = p.peak
       GROUP BY r.item_type, p.peak)
SELECT t.item_type, CAST(coalesce(pa.peak, 0) AS BIGINT) AS peak, pa.peak_at
FROM (SELECT DISTINCT item_type FROM d) t LEFT JOIN pa USING (item_type)
"""

ITEM_TYPE_UTILIZATION_SQL = f"""
SELECT s.item_type, p.peak, s.active, round_even(100.0 * p.peak / nullif(s.active, 0), 1) AS utilization
FROM ({ITEM_TYPE_STOCK_SQL}) s JOIN ({PEAK_CONCURRENCY_SQL}) p USING (item_type)
WHERE s.items > 0
"""

ITEM_TYPE_LOAN_COUNTS_SQL = f"""
WITH per AS (SELECT item_id, count(*) AS n FROM ({LOANS_SQL}) GROUP BY item_id)
SELECT i.item_type, CAST(count(*) AS BIGINT) AS items, CAST(coalesce(sum(per.n), 0) AS BIGINT) AS loans
FROM inventory i LEFT JOIN per USING (item_id) GROUP BY i.item_type
"""

_LABELLED = f"SELECT x.*, i.* EXCLUDE (item_id, item_type) FROM ({ITEM_TYPE_LABELS_SQL}) x JOIN ({INVENTORY_FLAGS_SQL}) i USING (item_id)"

SEASONAL_POPULARITY_SQL = f"""
WITH x AS ({_LABELLED}),
l AS (SELECT x.label_type, CASE WHEN month(l.checked_out) IN (12, 1, 2) THEN 'winter'
                                  WHEN month(l.checked_out) IN (3, 4, 5) THEN 'spring'
                                  WHEN month(l.checked_out) IN (6, 7, 8) THEN 'summer' ELSE 'fall' END AS season
      FROM ({LOANS_SQL}) l JOIN x USING (item_id)),
t AS (SELECT DISTINCT label_type FROM x WHERE label_type IS NOT NULL)
SELECT t.label_type,
       CAST(count(l.season) FILTER (WHERE l.season = 'winter') AS BIGINT) AS winter,
       CAST(count(l.season) FILTER (WHERE l.season = 'spring') AS BIGINT) AS spring,
       CAST(count(l.season) FILTER (WHERE l.season = 'summer') AS BIGINT) AS summer,
       CAST(count(l.season) FILTER (WHERE l.season = 'fall') AS BIGINT) AS fall,
       CAST(count(l.season) AS BIGINT) AS total
FROM t LEFT JOIN l USING (label_type) GROUP BY t.label_type
"""

AVAILABLE_ITEMS_BY_TYPE_SQL = f"""
WITH x AS ({_LABELLED}),
tied AS (SELECT DISTINCT item_id FROM ({LOANS_SQL})
         WHERE checked_in IS NULL AND due_date < TIMESTAMP '2025-01-01' - INTERVAL 42 DAY),
ok AS (SELECT * FROM x WHERE NOT (disabled OR shop_use_only OR lost_by_member_flag OR lost_in_shop
                                  OR not_fixable OR in_maintenance)
         AND item_id NOT IN (SELECT item_id FROM tied)),
t AS (SELECT DISTINCT label_type FROM x WHERE label_type IS NOT NULL)
SELECT t.label_type, CAST(count(ok.item_id) AS BIGINT) AS available FROM t LEFT JOIN ok USING (label_type)
GROUP BY t.label_type
"""

MAINTENANCE_PRIORITY_SQL = f"""
WITH x AS ({_LABELLED}),
s AS ({SEASONAL_POPULARITY_SQL}),
a AS ({AVAILABLE_ITEMS_BY_TYPE_SQL}),
r AS (SELECT x.item_id, x.name, x.label_type, coalesce(s.total, 0) AS type_loans,
             coalesce(a.available, 0) AS available, coalesce(s.winter, 0) AS now_loans,
             coalesce(s.spring, 0) AS next_loans
      FROM x LEFT JOIN s USING (label_type) LEFT JOIN a USING (label_type)
      WHERE x.in_maintenance AND NOT (x.disabled OR x.not_fixable OR x.lost_in_shop))
SELECT item_id, name, label_type, CAST(type_loans AS BIGINT) AS type_loans, CAST(available AS BIGINT) AS available,
       round_even(type_loans / nullif(available, 0), 0) AS usage_ratio,
       round_even(now_loans / nullif(available, 0), 0) AS current_ratio,
       round_even(next_loans / nullif(available, 0), 0) AS next_ratio,
       type_loans > 0 AND available = 0 AS no_stock
FROM r
"""

# Time out is counted over the gaps between neighbouring instants of an item.
ITEM_SCORECARD_SQL = f"""
WITH loans AS ({LOANS_SQL}), report_date AS (SELECT TIMESTAMP '2025-01-01' AS t),
use AS (SELECT item_id, count(*) AS loans, count(DISTINCT member_id) AS borrowers, max(checked_out) AS last_checked_out
        FROM loans GROUP BY item_id),
spans AS (SELECT item_id, checked_out AS s, least(coalesce(checked_in, t), t) AS e FROM loans, report_date
          WHERE checked_out < least(coalesce(checked_in, t), t)),
covered AS (SELECT *, max(e) OVER (PARTITION BY item_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
            FROM spans),
days AS (SELECT item_id, sum(greatest(epoch(e) - epoch(greatest(s, coalesce(seen, s))), 0)) / 86400.0 AS days_out
         FROM covered GROUP BY item_id),
fees AS (SELECT item_id, sum(payment_amount) AS fees FROM ({TYPED_LEDGER_SQL})
         WHERE payment_method IS NOT NULL AND transaction_type IN ('Loan Fee', 'Late Fee') GROUP BY item_id),
cost AS (SELECT item_id, max(estimated_cost) AS estimated_cost FROM item_costs GROUP BY item_id)
SELECT item_id, name, item_type, coalesce(loans, 0) AS loans, coalesce(borrowers, 0) AS borrowers, last_checked_out,
       coalesce(days_out, 0) AS days_out, coalesce(fees, 0) AS fees, estimated_cost
FROM inventory LEFT JOIN use USING (item_id) LEFT JOIN days USING (item_id) LEFT JOIN fees USING (item_id)
     LEFT JOIN cost USING (item_id)
"""

TYPES_BORROWED_TOGETHER_SQL = f"""
WITH lines AS (SELECT DISTINCT member_id, checked_out, item_type FROM ({LOANS_SQL}) LEFT JOIN inventory USING (item_id)),
typed AS (SELECT * FROM lines WHERE item_type IS NOT NULL),
single AS (SELECT item_type, count(*) AS n FROM typed GROUP BY item_type),
pairs AS (SELECT a.item_type AS type_a, b.item_type AS type_b, count(*) AS checkouts
          FROM typed a JOIN typed b USING (member_id, checked_out) WHERE a.item_type < b.item_type GROUP BY 1, 2)
SELECT type_a, type_b, checkouts, a.n AS checkouts_a, b.n AS checkouts_b,
       checkouts * (SELECT count(*) FROM (SELECT DISTINCT member_id, checked_out FROM lines))
       / CAST(a.n * b.n AS DOUBLE) AS lift
FROM pairs JOIN single a ON a.item_type = type_a JOIN single b ON b.item_type = type_b
"""
