"""Reference SQL (DuckDB dialect) for the activity reports.

Each constant states in plain SQL what the matching report in
``tooltally.plans.activity`` returns, over views named after the landed
tables. The test suite runs both and compares them.
"""

# Loans: segments chained into renewal chains.
LOANS_SQL = """
WITH seg AS (
  SELECT member_id, item_id, checked_out, checked_in, due_date, source_file, line_no,
         CASE WHEN regexp_extract(source_file, '([0-9]{4})', 1) <> ''
              THEN CAST(regexp_extract(source_file, '([0-9]{4})', 1) AS INTEGER) ELSE 9999 END AS file_rank
  FROM loan_segments
  WHERE member_id IS NOT NULL AND item_id IS NOT NULL
), dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id, item_id, checked_out, checked_in, due_date
                                 ORDER BY file_rank, line_no) AS copy_no
    FROM seg) WHERE copy_no = 1
), ordered AS (
  SELECT *, row_number() OVER w AS pos,
         CASE WHEN lag(checked_in) OVER w IS NOT NULL
               AND CAST(checked_out AS DATE) = CAST(lag(checked_in) OVER w AS DATE) THEN 0 ELSE 1 END AS starts
  FROM dedup
  WINDOW w AS (PARTITION BY member_id, item_id ORDER BY checked_out, checked_in NULLS LAST, file_rank, line_no)
), chained AS (
  SELECT *, sum(starts) OVER (PARTITION BY member_id, item_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS chain
  FROM ordered
), last_seg AS (
  SELECT *, first_value(checked_in) OVER c AS last_in, first_value(due_date) OVER c AS last_due
  FROM chained
  WINDOW c AS (PARTITION BY member_id, item_id, chain ORDER BY pos DESC)
)
SELECT member_id, item_id, min(checked_out) AS checked_out, any_value(last_in) AS checked_in,
       any_value(last_due) AS due_date, CAST(count(*) - 1 AS BIGINT) AS renewals
FROM last_seg GROUP BY member_id, item_id, chain
"""

CHECKOUTS_SQL = f"""
SELECT member_id, checked_out, CAST(count(*) AS BIGINT) AS item_count
FROM ({LOANS_SQL}) GROUP BY member_id, checked_out
"""


def _monthly(source: str, name: str) -> str:
    return f"""
    (WITH c AS (SELECT CAST(date_trunc('month', checked_out) AS DATE) AS month, count(*) AS n
                FROM ({source}) GROUP BY 1),
          s AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM c)
     SELECT s.month, CAST(coalesce(c.n, 0) AS BIGINT) AS {name} FROM s LEFT JOIN c USING (month))
    """


# Monthly loans and checkouts, each zero-filled over its own span.
MONTHLY_ACTIVITY_SQL = f"""
SELECT coalesce(l.month, c.month) AS month, l.loans, c.checkouts
FROM {_monthly(LOANS_SQL, 'loans')} l
FULL OUTER JOIN {_monthly(CHECKOUTS_SQL, 'checkouts')} c ON l.month = c.month
"""

# Monthly loans, zero-filled between the first and last active month.
MONTHLY_LOAN_COUNTS_SQL = f"SELECT * FROM {_monthly(LOANS_SQL, 'loans')}"

# Loans and checkouts per calendar year of check-out.
YEARLY_COUNTS_SQL = f"""
WITH l AS (SELECT CAST(year(checked_out) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS loans
           FROM ({LOANS_SQL}) GROUP BY 1),
     c AS (SELECT CAST(year(checked_out) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS checkouts
           FROM ({CHECKOUTS_SQL}) GROUP BY 1)
SELECT l.year, l.loans, CAST(coalesce(c.checkouts, 0) AS BIGINT) AS checkouts FROM l LEFT JOIN c USING (year)
"""

# Checkouts: loans started by one member at one instant.
BUILD_CHECKOUTS_SQL = CHECKOUTS_SQL

# Distinct borrowers after 2024-01-01 00:00.
DISTINCT_BORROWERS_SQL = f"""
SELECT CAST(count(DISTINCT member_id) AS BIGINT) AS borrowers
FROM ({LOANS_SQL}) WHERE checked_out > TIMESTAMP '2024-01-01 00:00:00'
"""

# Lifetime headline figures.
LIFETIME_TOTALS_SQL = f"""
SELECT (SELECT CAST(count(activated) AS BIGINT) FROM members) AS activated_members,
       (SELECT CAST(count(*) AS BIGINT) FROM ({CHECKOUTS_SQL})) AS checkouts,
       (SELECT CAST(count(*) AS BIGINT) FROM ({LOANS_SQL})) AS loans
"""

# Loan lengths with open loans running to midnight of 2025-01-01.
LOAN_DURATIONS_SQL = f"""
SELECT member_id, item_id, checked_out, checked_in, checked_in IS NULL AS open,
       CAST(epoch(coalesce(checked_in, TIMESTAMP '2025-01-01 00:00:00')) - epoch(checked_out) AS BIGINT) AS seconds,
       CAST(floor((epoch(coalesce(checked_in, TIMESTAMP '2025-01-01 00:00:00')) - epoch(checked_out)) / 86400) AS BIGINT) AS days
FROM ({LOANS_SQL})
"""

# Loans of 2016 to 2024, tagged with year and month.
LOANS_IN_PERIOD_SQL = f"""
SELECT *, CAST(year(checked_out) AS INTEGER) AS year, CAST(date_trunc('month', checked_out) AS DATE) AS month
FROM ({LOANS_SQL})
WHERE checked_out >= TIMESTAMP '2016-01-01 00:00:00' AND checked_out < TIMESTAMP '2025-01-01 00:00:00'
  AND year(checked_out) <> 2015
"""

def _return_success_sql(days: int) -> str:
    return f"""
SELECT CAST(date_trunc('month', checked_out) AS DATE) AS month, CAST(count(*) AS BIGINT) AS loans,
       CAST(count(*) FILTER (WHERE checked_in IS NOT NULL
            AND epoch(checked_in) - epoch(checked_out) <= {days} * 86400) AS BIGINT) AS returned,
       round_even(100.0 * count(*) FILTER (WHERE checked_in IS NOT NULL
            AND epoch(checked_in) - epoch(checked_out) <= {days} * 86400) / count(*), 2) AS pct
FROM ({LOANS_SQL})
WHERE checked_out < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL {days} DAY
GROUP BY 1
"""


# Monthly share of loans returned within 31 days.
RETURN_SUCCESS_RATE_SQL = _return_success_sql(31)

# Monthly share of loans returned within 60 days.
RETURN_SUCCESS_RATE_60_SQL = _return_success_sql(60)

# Share of loans taken by staff accounts.
ADMIN_LOAN_SHARE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS loans,
       CAST(count(*) FILTER (WHERE member_id IN (SELECT member_id FROM admins)) AS BIGINT) AS admin_loans,
       round_even(100.0 * count(*) FILTER (WHERE member_id IN (SELECT member_id FROM admins)) / nullif(count(*), 0), 0) AS pct
FROM ({LOANS_SQL})
"""

# Twenty most-loaned items.
TOP_ITEMS_SQL = f"""
WITH per_item AS (SELECT item_id, CAST(count(*) AS BIGINT) AS loans FROM ({LOANS_SQL}) GROUP BY item_id),
     top AS (SELECT * FROM per_item ORDER BY loans DESC, item_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY t.loans DESC, t.item_id) AS INTEGER) AS rank,
       t.item_id, t.loans, i.name, i.item_type
FROM top t LEFT JOIN inventory i USING (item_id)
"""

# Recent checkouts placed in opening sessions and half-hour slots.
OPENING_HOUR_SLOTS_SQL = f"""
WITH c AS (SELECT member_id, checked_out, dayname(checked_out) AS dow,
                  hour(checked_out) * 60 + minute(checked_out) AS m
           FROM ({CHECKOUTS_SQL}) WHERE year(checked_out) > 2020)
SELECT c.member_id, c.checked_out, c.dow, CAST(c.m - o.open_minute AS INTEGER) AS minutes_after_opening,
       CAST((c.m - o.open_minute) // 30 + 1 AS INTEGER) AS half_hour
FROM c JOIN opening_hours o ON o.dow = c.dow
WHERE c.m - o.open_minute BETWEEN 0 AND o.length_minutes - 1
"""

# Checkouts per half-hour of the Saturday trial shift.
SHIFT_HISTOGRAM_SQL = f"""
WITH c AS (SELECT hour(checked_out) * 60 + minute(checked_out) - 540 AS m
           FROM ({CHECKOUTS_SQL})
           WHERE checked_out >= TIMESTAMP '2020-02-01 00:00:00' AND checked_out < TIMESTAMP '2020-03-13 00:00:00'
             AND dayname(checked_out) = 'Saturday')
SELECT CAST(m // 30 + 1 AS INTEGER) AS slot, CAST(count(*) AS BIGINT) AS checkouts
FROM c WHERE m BETWEEN 0 AND 299 GROUP BY 1
"""

# Dirty loan export rows per check.
SEGMENT_QUALITY_REPORT_SQL = """
WITH g AS (
  SELECT count(*) - 1 AS repeated,
         count(*) FILTER (WHERE member_id IS NULL) AS null_member,
         count(*) FILTER (WHERE item_id IS NULL) AS null_item,
         count(*) FILTER (WHERE due_date IS NULL) AS null_due,
         count(*) FILTER (WHERE checked_in < checked_out) AS checkin_before_checkout,
         count(*) FILTER (WHERE checked_in IS NOT NULL AND source_file <> 'loans-' || year(checked_in) || '.csv') AS late_file,
         count(*) FILTER (WHERE checked_in IS NULL AND source_file <> 'loans-checked-out.csv') AS open_in_year_file,
         count(*) FILTER (WHERE checked_in IS NOT NULL AND source_file = 'loans-checked-out.csv') AS closed_in_snapshot
  FROM loan_segments GROUP BY member_id, item_id, checked_out, checked_in, due_date
), t AS (SELECT sum(null_member) a, sum(null_item) b, sum(null_due) c, sum(checkin_before_checkout) d,
                sum(repeated) e, sum(late_file) f, sum(open_in_year_file) g, sum(closed_in_snapshot) h FROM g)
SELECT * FROM (
  SELECT 'null_member' AS "check", CAST(a AS BIGINT) AS rows FROM t UNION ALL
  SELECT 'null_item', CAST(b AS BIGINT) FROM t UNION ALL
  SELECT 'null_due', CAST(c AS BIGINT) FROM t UNION ALL
  SELECT 'checkin_before_checkout', CAST(d AS BIGINT) FROM t UNION ALL
  SELECT 'repeated', CAST(e AS BIGINT) FROM t UNION ALL
  SELECT 'late_file', CAST(f AS BIGINT) FROM t UNION ALL
  SELECT 'open_in_year_file', CAST(g AS BIGINT) FROM t UNION ALL
  SELECT 'closed_in_snapshot', CAST(h AS BIGINT) FROM t)
"""


def _trunc6(x: str) -> str:
    return f"CAST(trunc(round({x}, 6)) AS BIGINT)"


_DURATIONS = f"""
SELECT CAST(year(checked_out) AS INTEGER) AS year,
       epoch(coalesce(checked_in, TIMESTAMP '2025-01-01 00:00:00')) - epoch(checked_out) AS seconds
FROM ({LOANS_SQL})
"""

# Loan lengths per check-out year, in whole days.
LOAN_LENGTH_STATS_SQL = f"""
SELECT year, CAST(count(*) AS BIGINT) AS loans,
       round_even(avg(seconds) / 86400.0, 0) AS mean_days, round_even(stddev_samp(seconds) / 86400.0, 0) AS std_days,
       round_even(min(seconds) / 86400.0, 0) AS min_days,
       round_even(quantile_cont(seconds, 0.25) / 86400.0, 0) AS p25_days,
       round_even(quantile_cont(seconds, 0.5) / 86400.0, 0) AS p50_days,
       round_even(quantile_cont(seconds, 0.75) / 86400.0, 0) AS p75_days,
       round_even(quantile_cont(seconds, 0.95) / 86400.0, 0) AS p95_days,
       round_even(quantile_cont(seconds, 0.99) / 86400.0, 0) AS p99_days,
       round_even(max(seconds) / 86400.0, 0) AS max_days
FROM ({_DURATIONS}) GROUP BY year
"""

# Items per checkout per year.
BASKET_SIZE_STATS_SQL = f"""
SELECT CAST(year(checked_out) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS checkouts,
       avg(item_count) AS mean, stddev_samp(item_count) AS std, CAST(min(item_count) AS BIGINT) AS min,
       {_trunc6('quantile_cont(item_count, 0.5)')} AS p50, {_trunc6('quantile_cont(item_count, 0.75)')} AS p75,
       {_trunc6('quantile_cont(item_count, 0.9)')} AS p90, {_trunc6('quantile_cont(item_count, 0.99)')} AS p99,
       CAST(max(item_count) AS BIGINT) AS max
FROM ({CHECKOUTS_SQL}) GROUP BY 1
"""

# Monthly loan and checkout volumes over each series' own span.
MONTHLY_VOLUME_STATS_SQL = f"""
WITH s AS (SELECT 'loans' AS series, loans AS v FROM {_monthly(LOANS_SQL, 'loans')}
           UNION ALL SELECT 'checkouts', checkouts FROM {_monthly(CHECKOUTS_SQL, 'checkouts')})
SELECT series, CAST(count(*) AS BIGINT) AS months, avg(v) AS mean, stddev_samp(v) AS std,
       CAST(min(v) AS BIGINT) AS min,
       {_trunc6('quantile_cont(v, 0.25)')} AS p25, {_trunc6('quantile_cont(v, 0.5)')} AS p50,
       {_trunc6('quantile_cont(v, 0.75)')} AS p75, {_trunc6('quantile_cont(v, 0.9)')} AS p90,
       CAST(max(v) AS BIGINT) AS max
FROM s GROUP BY series
"""


def _box(values: str) -> str:
    return f"""
    WITH x AS ({values}),
    q AS (SELECT year, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
                 quantile_cont(v, 0.75) AS q3 FROM x GROUP BY year)
    SELECT q.year, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
           CAST(min(x.v) FILTER (WHERE x.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS DOUBLE) AS whisker_low,
           CAST(max(x.v) FILTER (WHERE x.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS DOUBLE) AS whisker_high,
           CAST(count(*) FILTER (WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
    FROM x JOIN q USING (year) GROUP BY q.year, q.n, q.q1, q.median, q.q3
    """


# Box figures of loan days per check-out year.
LOAN_DAYS_BOX_STATS_SQL = _box(f"SELECT year, CAST(floor(seconds / 86400) AS BIGINT) AS v FROM ({_DURATIONS})")

# Box figures of items per checkout per year.
BASKET_SIZE_BOX_STATS_SQL = _box(
    f"SELECT CAST(year(checked_out) AS INTEGER) AS year, item_count AS v FROM ({CHECKOUTS_SQL})")
