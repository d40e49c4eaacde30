"""Reference SQL (DuckDB dialect) for the ledger reports in
``tooltally.plans.ledger``, over views named after the landed tables.

The renewal log is stated as the plain sequential walk (a recursive query
over each member's lines in order), an independent check of the window-based
closed form the library uses.
"""

from tooltally.plans.activity_sql import LOANS_SQL
from tooltally.plans.people_sql import box_sql

_MONEY = ["payment_amount", "discount", "on_account", "transaction_amount", "amount_due",
          "amount_paid", "amount_due_for_line_item", "actual_paid"]


def _money(c: str) -> str:
    t = f"trim({c})"
    body = f"regexp_replace({t}, '[$,()]', '', 'g')"
    value = (f"CASE WHEN regexp_full_match({body}, '[0-9]*(\\.[0-9]{{0,2}})?') AND regexp_matches({body}, '[0-9]') "
             f"THEN TRY_CAST({body} AS DECIMAL(18,2)) END")
    return (f"CAST(CASE WHEN {c} IS NULL OR {t} = '' THEN 0 WHEN starts_with({t}, '(') THEN -({value}) "
            f"ELSE {value} END AS DECIMAL(18,2))")


# Ledger lines with parsed money (no fee-category carry).
TYPED_LEDGER_SQL = f"""
SELECT * REPLACE ({', '.join(f'{_money(c)} AS {c}' for c in _MONEY)}),
       CAST(regexp_extract(source_file, '([0-9]{{4}})', 1) AS INTEGER) AS file_rank
FROM ledger
"""

# Typed ledger with the fee category carried down in source order.
INGEST_LEDGER_SQL = f"""
SELECT transaction_id, member_id, ts, payment_method, payment_amount, discount, on_account, transaction_amount,
       amount_due, amount_paid,
       last_value(item_type IGNORE NULLS) OVER (ORDER BY file_rank, line_no ROWS UNBOUNDED PRECEDING) AS item_type,
       transaction_type, amount_due_for_line_item, actual_paid, item_id, membership_type, handled_by, notes,
       renewal, source_file, line_no,
       {' AND '.join(f'{c} IS NOT NULL' for c in _MONEY)} AS parse_ok
FROM ({TYPED_LEDGER_SQL})
"""

LEDGER_PARSE_ERRORS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT source_file, line_no, '{c}' AS \"column\", transaction_id, {c} AS raw FROM ledger "
    f"WHERE trim({c}) <> '' AND {_money(c)} IS NULL" for c in _MONEY) + ")"

REVENUE_BY_TYPE_SQL = f"""
SELECT item_type, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(payment_amount), 0) AS DECIMAL(18,2)) AS payment,
       CAST(coalesce(sum(discount), 0) AS DECIMAL(18,2)) AS discount
FROM ({INGEST_LEDGER_SQL}) WHERE payment_method IS NOT NULL AND item_type IS NOT NULL GROUP BY item_type
"""

FEE_REVENUE_BY_YEAR_SQL = f"""
SELECT CAST(year(ts) AS INTEGER) AS year,
       CASE transaction_type WHEN 'Late Fee' THEN 'late' ELSE 'membership' END AS kind,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(payment_amount), 0) AS DECIMAL(18,2)) AS payment,
       CAST(coalesce(sum(discount), 0) AS DECIMAL(18,2)) AS discount
FROM ({TYPED_LEDGER_SQL})
WHERE payment_method IS NOT NULL AND transaction_type IN ('Late Fee', 'Membership Fee')
GROUP BY ALL
"""

# Yearly fee revenue with every paid non-membership line counted as late fees.
FEE_REVENUE_BY_YEAR_OTHER_LATE_SQL = f"""
SELECT CAST(year(ts) AS INTEGER) AS year,
       CASE WHEN transaction_type = 'Membership Fee' THEN 'membership' ELSE 'late' END AS kind,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(payment_amount), 0) AS DECIMAL(18,2)) AS payment,
       CAST(coalesce(sum(discount), 0) AS DECIMAL(18,2)) AS discount
FROM ({TYPED_LEDGER_SQL})
WHERE payment_method IS NOT NULL
GROUP BY ALL
"""

DONATION_DISTRIBUTION_SQL = box_sql(f"""
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(payment_amount AS DOUBLE) AS v FROM ({TYPED_LEDGER_SQL})
WHERE transaction_type = 'Membership Fee' AND payment_method IS NOT NULL AND payment_amount >= 0
""", ["year"])

MEMBER_LOOKUP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY file_rank, line_no) AS BIGINT) AS rank, source_file, line_no, ts,
       transaction_id, transaction_type, membership_type, payment_amount
FROM ({TYPED_LEDGER_SQL}) WHERE member_id = '1'
"""


def _walk(carry: bool) -> str:
    """Sequential renewal walk; ``carry`` compares with the last accepted line."""
    prev_ok = "w.last_ok" if carry else "w.prev_ok"
    return f"""
WITH RECURSIVE lines AS (
  SELECT member_id, ts, membership_type, transaction_type, source_file, line_no,
         CASE WHEN membership_type IN ('regular', 'Standard (Annual)', 'Flexible', 'Sustaining (Annual)') THEN 364
              WHEN membership_type = 'Standard (Monthly)' THEN 31 END AS term,
         transaction_type = 'Membership Change'
           AND membership_type IN ('Prospective', 'ExtremelyOverdueItems', 'Shop Use Only', 'Discontinued') AS skip_change,
         CAST(regexp_extract(source_file, '([0-9]{{4}})', 1) AS INTEGER) AS file_rank
  FROM ledger
  WHERE transaction_type IN ('Membership Change', 'Membership Fee') AND member_id IS NOT NULL
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY ts, file_rank, line_no) AS rn
  FROM lines WHERE term IS NOT NULL OR coalesce(skip_change, false)
), walk AS (
  SELECT member_id, rn, ts, membership_type, source_file, line_no,
         NOT coalesce(skip_change, false) AS ok,
         CASE WHEN NOT coalesce(skip_change, false) THEN ts + to_days(term) END AS expires,
         NOT coalesce(skip_change, false) AS prev_ok,
         CASE WHEN NOT coalesce(skip_change, false) THEN ts + to_days(term) END AS prev_exp,
         membership_type AS prev_type,
         NOT coalesce(skip_change, false) AS last_ok,
         CASE WHEN NOT coalesce(skip_change, false) THEN ts + to_days(term) END AS last_exp,
         CASE WHEN NOT coalesce(skip_change, false) THEN membership_type END AS last_type,
         ts AS prev_ts
  FROM kept WHERE rn = 1
  UNION ALL
  SELECT k.member_id, k.rn, k.ts, k.membership_type, k.source_file, k.line_no, s.ok, s.expires,
         s.ok, s.expires, k.membership_type,
         s.ok OR w.last_ok,
         CASE WHEN s.ok THEN s.expires ELSE w.last_exp END,
         CASE WHEN s.ok THEN k.membership_type ELSE w.last_type END,
         k.ts
  FROM walk w JOIN kept k ON k.member_id = w.member_id AND k.rn = w.rn + 1,
  LATERAL (SELECT
      NOT (coalesce(k.skip_change, false)
           OR (k.transaction_type = 'Membership Fee' AND w.prev_ok AND k.ts - w.prev_ts < INTERVAL 5 MINUTE)) AS ok) o,
  LATERAL (SELECT o.ok AS ok,
      CASE WHEN NOT o.ok THEN NULL
           WHEN {prev_ok} AND {'w.last_type' if carry else 'w.prev_type'} = k.membership_type
             THEN greatest(k.ts, {'w.last_exp' if carry else 'w.prev_exp'}) + to_days(k.term)
           ELSE k.ts + to_days(k.term) END AS expires) s
)
SELECT member_id, ts, membership_type, expires, source_file, line_no FROM walk WHERE ok
"""


RENEWAL_LOG_SQL = _walk(carry=False)
RENEWAL_LOG_CARRY_SQL = _walk(carry=True)

TRAILING_RENEWAL_RATE_SQL = f"""
WITH log AS ({RENEWAL_LOG_SQL}),
m AS (SELECT CAST(unnest(generate_series(DATE '2018-01-01',
        CAST(date_trunc('month', TIMESTAMP '2025-01-01' - INTERVAL 182 DAY) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month),
c AS (SELECT DISTINCT m.month, log.member_id FROM m JOIN log
        ON log.expires >= CAST(m.month AS TIMESTAMP) - INTERVAL 273 DAY
       AND log.expires < CAST(m.month AS TIMESTAMP) - INTERVAL 182 DAY),
r AS (SELECT c.month, c.member_id,
             EXISTS (SELECT 1 FROM log l WHERE l.member_id = c.member_id
                     AND l.expires >= CAST(c.month AS TIMESTAMP) - INTERVAL 182 DAY
                     AND l.ts < CAST(c.month AS TIMESTAMP)) AS renewed
      FROM c)
SELECT m.month, CAST(count(r.member_id) AS BIGINT) AS cohort,
       CAST(count(r.member_id) FILTER (WHERE r.renewed) AS BIGINT) AS renewed,
       coalesce(count(r.member_id) FILTER (WHERE r.renewed) / nullif(count(r.member_id), 0), 0) AS rate
FROM m LEFT JOIN r USING (month) GROUP BY m.month
"""

# Every member is judged at every month start.
MEMBERSHIP_MOVEMENT_SQL = f"""
WITH log AS (SELECT *, CASE WHEN regexp_extract(source_file, '([0-9]{{4}})', 1) <> ''
                       THEN CAST(regexp_extract(source_file, '([0-9]{{4}})', 1) AS INTEGER) ELSE 9999 END AS file_rank
             FROM ({RENEWAL_LOG_SQL})),
months AS (SELECT unnest(generate_series(date_trunc('month', min(ts)) + INTERVAL 1 MONTH, TIMESTAMP '2025-01-01',
                                         INTERVAL 1 MONTH)) AS t FROM log),
state AS (SELECT t, member_id, arg_max(expires, (ts, file_rank, line_no)) > t AS active
          FROM months JOIN log ON ts < t GROUP BY t, member_id),
steps AS (SELECT t, active, coalesce(lag(active) OVER w, false) AS was,
                 coalesce(bool_or(active) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ever
          FROM state WINDOW w AS (PARTITION BY member_id ORDER BY t))
SELECT CAST(t AS DATE) AS month, count(*) FILTER (WHERE active) AS active,
       count(*) FILTER (WHERE active AND NOT ever) AS joined,
       count(*) FILTER (WHERE active AND ever AND NOT was) AS returned,
       count(*) FILTER (WHERE was AND NOT active) AS lapsed
FROM months LEFT JOIN steps USING (t) GROUP BY t
"""

# Loans are matched with the membership that was running at their check-out.
USAGE_BY_MEMBERSHIP_SQL = f"""
WITH log AS (SELECT *, CASE WHEN regexp_extract(source_file, '([0-9]{{4}})', 1) <> ''
                       THEN CAST(regexp_extract(source_file, '([0-9]{{4}})', 1) AS INTEGER) ELSE 9999 END AS file_rank
             FROM ({RENEWAL_LOG_SQL}) WHERE ts IS NOT NULL),
spans AS (SELECT member_id, membership_type, ts, least(expires, TIMESTAMP '2025-01-01',
                 lead(ts) OVER (PARTITION BY member_id ORDER BY ts, file_rank, line_no)) AS until FROM log),
years AS (SELECT CAST(unnest(range(1990, 2060)) AS INTEGER) AS year),
days AS (SELECT year, membership_type, sum(epoch(least(until, make_timestamp(year + 1, 1, 1, 0, 0, 0))
                                                 - greatest(ts, make_timestamp(year, 1, 1, 0, 0, 0)))) / 86400 AS days
         FROM spans JOIN years ON ts < make_timestamp(year + 1, 1, 1, 0, 0, 0) AND until > make_timestamp(year, 1, 1, 0, 0, 0)
         WHERE ts < until GROUP BY ALL),
used AS (SELECT CAST(year(checked_out) AS INTEGER) AS year, membership_type, count(*) AS loans, count(DISTINCT l.member_id) AS borrowers
         FROM ({LOANS_SQL}) l LEFT JOIN spans s ON s.member_id = l.member_id AND ts <= checked_out AND checked_out < until GROUP BY ALL)
SELECT coalesce(d.year, u.year) AS year, coalesce(d.membership_type, u.membership_type) AS membership_type,
       coalesce(days, 0) AS membership_days, coalesce(loans, 0) AS loans, coalesce(borrowers, 0) AS borrowers,
       365 * coalesce(loans, 0) / nullif(days, 0) AS loans_per_year
FROM days d FULL JOIN used u ON d.year = u.year AND d.membership_type = u.membership_type
"""
