"""Reference SQL (DuckDB dialect) for the overdue and loss reports in
``tooltally.plans.overdue``, over views named after the landed tables."""

from tooltally.plans.activity_sql import LOANS_SQL
from tooltally.plans.people_sql import MEMBERS_SQL, box_sql

# Inventory with the seven status flags.
INVENTORY_FLAGS_SQL = """
SELECT *,
  list_contains(parts, 'Disabled') AS disabled, list_contains(parts, 'In Maintenance') AS in_maintenance,
  list_contains(parts, 'Shop Use Only') AS shop_use_only, list_contains(parts, 'Wish List') AS wish_list,
  list_contains(parts, 'Lost In Shop') AS lost_in_shop, list_contains(parts, 'Lost By Member') AS lost_by_member_flag,
  list_contains(parts, 'Not Fixable') AS not_fixable
FROM (SELECT *, list_transform(string_split(coalesce(statuses, ''), ','), lambda x: trim(x)) AS parts FROM inventory)
"""

# Loss flags per item, as of 2025-01-01.
CLASSIFIED_SQL = f"""
WITH vo AS (SELECT DISTINCT item_id FROM ({LOANS_SQL})
            WHERE checked_in IS NULL AND checked_out < TIMESTAMP '2025-01-01' - INTERVAL 364 DAY),
i AS (SELECT *, coalesce(lower(description), '') AS d, coalesce(lower(admin_notes), '') AS n FROM ({INVENTORY_FLAGS_SQL})),
f AS (
  SELECT i.*, vo.item_id IS NOT NULL AS very_overdue,
         lost_by_member_flag OR contains(d, 'item was lost') OR contains(n, 'item was lost') AS lost_by_member,
         (disabled AND contains(d, 'never returned')) OR contains(d, 'not returned')
           OR contains(n, 'never returned') OR contains(n, 'not returned') AS never_returned,
         (disabled AND contains(d, 'stolen')) OR contains(n, 'stolen') AS stolen
  FROM i LEFT JOIN vo USING (item_id))
SELECT *, very_overdue OR lost_by_member OR never_returned OR stolen AS unreturned FROM f
"""

CLASSIFY_UNRETURNED_SQL = f"""
SELECT item_id, very_overdue, lost_by_member, never_returned, stolen, unreturned FROM ({CLASSIFIED_SQL})
"""

LOSS_BREAKDOWN_SQL = f"""
SELECT very_overdue, lost_by_member, never_returned, stolen, CAST(count(*) AS BIGINT) AS items
FROM ({CLASSIFIED_SQL}) GROUP BY ALL
"""

LOSS_RATES_SQL = f"""
WITH c AS (SELECT c.*, c.item_id IN (SELECT item_id FROM ({LOANS_SQL})) AS loaned FROM ({CLASSIFIED_SQL}) c)
SELECT CAST(count(*) AS BIGINT) AS items, CAST(count(*) FILTER (WHERE unreturned) AS BIGINT) AS unreturned,
       count(*) FILTER (WHERE unreturned) / nullif(count(*), 0) AS rate_all,
       CAST(count(*) FILTER (WHERE loaned) AS BIGINT) AS loaned_items,
       CAST(count(*) FILTER (WHERE loaned AND unreturned) AS BIGINT) AS unreturned_loaned,
       count(*) FILTER (WHERE loaned AND unreturned) / nullif(count(*) FILTER (WHERE loaned), 0) AS rate_loaned
FROM c
"""

SUSPICIOUS_LOSS_NOTES_SQL = f"""
WITH c AS (SELECT * FROM ({CLASSIFIED_SQL}) WHERE NOT lost_by_member),
t AS (SELECT description AS text FROM c UNION ALL SELECT admin_notes FROM c)
SELECT DISTINCT text FROM t
WHERE text IS NOT NULL AND regexp_matches(lower(text), 'return|lost|stolen')
"""

_PER_MEMBER = f"""
WITH od AS (SELECT l.member_id, l.item_id, l.due_date, i.name,
                   coalesce(i.disabled OR i.lost_in_shop OR i.lost_by_member_flag OR i.not_fixable, false) AS bad
            FROM ({LOANS_SQL}) l LEFT JOIN ({INVENTORY_FLAGS_SQL}) i USING (item_id)
            WHERE l.checked_in IS NULL AND l.due_date < TIMESTAMP '2025-01-01' - INTERVAL 1 DAY),
cost AS (SELECT item_id, max(estimated_cost) AS c FROM item_costs GROUP BY item_id),
x AS (SELECT od.*, cost.c FROM od LEFT JOIN cost USING (item_id) WHERE NOT bad)
SELECT member_id, min(due_date) AS earliest_due,
       array_to_string(list_sort(list_distinct(list(name))), ', ') AS items,
       array_to_string(list_transform(list_sort(list_distinct(list(item_id))), lambda v: CAST(v AS VARCHAR)), ', ') AS item_ids,
       CAST(coalesce(sum(c), 0) AS DECIMAL(18,2)) AS total_cost,
       coalesce(sum(c), 0) >= 200 AS high_value
FROM x GROUP BY member_id
"""

OVERDUE_CONTACT_LIST_SQL = f"""
SELECT c.username, c.first_name, c.last_name, c.email, c.phone,
       p.earliest_due, p.items, p.item_ids, p.total_cost, p.high_value
FROM ({_PER_MEMBER}) p JOIN contacts c USING (member_id)
"""

SHUFFLED_WORKLIST_SQL = f"""
SELECT c.username, c.first_name, c.last_name, c.email, c.phone,
       p.earliest_due, p.items, p.item_ids, p.total_cost, p.high_value,
       CAST(('0x' || substr(md5('2025' || p.member_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS sort_key
FROM ({_PER_MEMBER}) p JOIN contacts c USING (member_id)
ORDER BY sort_key, username
"""

_COHORT = f"""
SELECT *, checked_in IS NULL AS open FROM ({LOANS_SQL})
WHERE checked_out >= TIMESTAMP '2025-01-01' - INTERVAL 364 DAY AND checked_out < TIMESTAMP '2025-01-01' - INTERVAL 91 DAY
"""

RECENT_OVERDUE_RATES_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS loans, CAST(count(*) FILTER (WHERE open) AS BIGINT) AS open_loans,
       count(*) FILTER (WHERE open) / nullif(count(*), 0) AS loan_rate,
       CAST(count(DISTINCT member_id) AS BIGINT) AS borrowers,
       CAST(count(DISTINCT member_id) FILTER (WHERE open) AS BIGINT) AS open_borrowers,
       count(DISTINCT member_id) FILTER (WHERE open) / nullif(count(DISTINCT member_id), 0) AS borrower_rate
FROM ({_COHORT})
"""

TOP_OVERDUE_MEMBERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, member_id) AS INTEGER) AS rank, member_id, n AS open_loans
FROM (SELECT member_id, CAST(count(*) AS BIGINT) AS n FROM ({_COHORT}) WHERE open GROUP BY member_id)
ORDER BY n DESC, member_id LIMIT 10
"""

OVERDUE_PER_MEMBER_BOX_STATS_SQL = box_sql(
    f"SELECT count(*) AS v FROM ({_COHORT}) WHERE open GROUP BY member_id", [])

TRAILING_OVERDUE_RATE_SQL = f"""
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2017-04-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS month),
l AS (SELECT member_id, checked_out, checked_in FROM ({LOANS_SQL})),
c AS (SELECT m.month, l.member_id, l.checked_in IS NULL OR l.checked_in > CAST(m.month AS TIMESTAMP) AS od
      FROM m JOIN l ON l.checked_out >= CAST(m.month AS TIMESTAMP) - INTERVAL 455 DAY
                   AND l.checked_out < CAST(m.month AS TIMESTAMP) - INTERVAL 91 DAY),
agg AS (SELECT month, count(*) AS loans, count(*) FILTER (WHERE od) AS overdue_loans,
               count(DISTINCT member_id) AS borrowers, count(DISTINCT member_id) FILTER (WHERE od) AS overdue_borrowers
        FROM c GROUP BY month)
SELECT m.month, CAST(coalesce(loans, 0) AS BIGINT) AS loans, CAST(coalesce(overdue_loans, 0) AS BIGINT) AS overdue_loans,
       overdue_loans / nullif(loans, 0) AS loan_rate,
       CAST(coalesce(borrowers, 0) AS BIGINT) AS borrowers, CAST(coalesce(overdue_borrowers, 0) AS BIGINT) AS overdue_borrowers,
       overdue_borrowers / nullif(borrowers, 0) AS borrower_rate
FROM m LEFT JOIN agg USING (month)
"""

# Members reassigned for loans open over 52 weeks.
REASSIGN_OVERDUE_MEMBERS_SQL = """
WITH listed AS (SELECT DISTINCT member_id FROM ({loans})
                WHERE checked_in IS NULL AND checked_out < TIMESTAMP '2025-01-01' - INTERVAL 364 DAY),
m AS ({members})
SELECT m.member_id, sex, age, race_native, race_asian, race_black, race_hispanic, race_white, race_pacific,
       race_other, confirmed, created, activated,
       CASE WHEN l.member_id IS NOT NULL THEN 'ExtremelyOverdueItems' ELSE membership_type END AS membership_type,
       last_changed,
       CASE WHEN l.member_id IS NOT NULL THEN NULL ELSE expiration END AS expiration, note, warning,
       l.member_id IS NOT NULL AND (membership_type IS DISTINCT FROM 'ExtremelyOverdueItems'
                                    OR expiration IS NOT NULL) AS changed
FROM m LEFT JOIN listed l USING (member_id)
""".format(loans=LOANS_SQL, members=MEMBERS_SQL)

# Survival of loans day by day, each open loan compared with every day up to 52 weeks.
LOSS_OUTLOOK_SQL = f"""
WITH l AS (SELECT *, checked_in IS NULL OR checked_in > TIMESTAMP '2025-01-01' AS open,
                  CAST(floor(epoch(CASE WHEN checked_in <= TIMESTAMP '2025-01-01' THEN checked_in ELSE TIMESTAMP '2025-01-01' END
                                   - checked_out) / 86400) AS BIGINT) AS days_out
           FROM ({LOANS_SQL})
           WHERE checked_out < TIMESTAMP '2025-01-01' AND (checked_in IS NULL OR checked_in >= checked_out)),
k AS (SELECT d, (SELECT count(*) FROM l WHERE days_out >= d) AS risk,
             (SELECT count(*) FROM l WHERE days_out = d AND NOT open) AS back
      FROM (SELECT unnest(range(0, 365)) AS d)),
chance AS (SELECT a.d AS days_out, coalesce(product(1 - b.back / b.risk), 1) AS p
           FROM k a LEFT JOIN k b ON b.d > a.d AND b.risk > 0 GROUP BY a.d),
c AS (SELECT item_id, max(estimated_cost) AS cost FROM item_costs GROUP BY item_id)
SELECT member_id, l.item_id, checked_out, l.days_out, coalesce(p, 1) AS loss_chance,
       CAST(cost AS DECIMAL(18,2)) AS estimated_cost, CAST(cost AS DOUBLE) * coalesce(p, 1) AS expected_loss
FROM l LEFT JOIN chance USING (days_out) LEFT JOIN c ON c.item_id = l.item_id WHERE open
"""
