"""Reference SQL (DuckDB dialect) for the member reports in
``tooltally.plans.people``, over views named after the landed tables."""

from tooltally.plans.activity_sql import CHECKOUTS_SQL, LOANS_SQL

# Members as typed: sex filled, flags as booleans.
MEMBERS_SQL = """
SELECT member_id, coalesce(sex, 'unknown') AS sex, age,
       CASE race_native WHEN 'Y' THEN true WHEN 'F' THEN false END AS race_native,
       CASE race_asian WHEN 'Y' THEN true WHEN 'F' THEN false END AS race_asian,
       CASE race_black WHEN 'Y' THEN true WHEN 'F' THEN false END AS race_black,
       CASE race_hispanic WHEN 'Y' THEN true WHEN 'F' THEN false END AS race_hispanic,
       CASE race_white WHEN 'Y' THEN true WHEN 'F' THEN false END AS race_white,
       CASE race_pacific WHEN 'Y' THEN true WHEN 'F' THEN false END AS race_pacific,
       CASE race_other WHEN 'Y' THEN true WHEN 'F' THEN false END AS race_other,
       CASE confirmed WHEN 'Y' THEN true WHEN 'F' THEN false END AS confirmed,
       created, activated, membership_type, last_changed, expiration, note, warning
FROM members
"""

INGEST_MEMBERS_SQL = MEMBERS_SQL
INGEST_ADMINS_SQL = MEMBERS_SQL.replace("FROM members", "FROM admins")

_INCLUDED = f"""(SELECT * FROM ({MEMBERS_SQL})
  WHERE membership_type IS NULL OR membership_type <> 'Request_CheckIDAddressPhoneDOB')"""

# Members per sex with percentages.
SEX_DISTRIBUTION_SQL = f"""
SELECT sex, CAST(count(*) AS BIGINT) AS members,
       round_even(100.0 * count(*) / (SELECT count(*) FROM {_INCLUDED}), 2) AS pct
FROM {_INCLUDED} GROUP BY sex
"""


def _age_sql(value: str) -> str:
    return f"""
    WITH v AS (SELECT {value} AS a FROM {_INCLUDED}),
    b AS (SELECT CASE WHEN a IS NULL THEN 'unknown' WHEN a < 20 THEN '0-19' WHEN a < 30 THEN '20-29'
                      WHEN a < 40 THEN '30-39' WHEN a < 50 THEN '40-49' WHEN a < 60 THEN '50-59'
                      WHEN a < 70 THEN '60-69' ELSE '70+' END AS band FROM v)
    SELECT band, CAST(count(*) AS BIGINT) AS members,
           round_even(100.0 * count(*) / (SELECT count(*) FROM {_INCLUDED}), 2) AS pct
    FROM b GROUP BY band
    """


# Members per age band, four-digit ages by their last two digits.
AGE_DISTRIBUTION_SQL = _age_sql(
    "CASE WHEN age BETWEEN 10 AND 99 THEN age WHEN age BETWEEN 1000 AND 9999 THEN age % 100 END")

# Members per age band, four-digit ages as birth years relative to 2025.
AGE_DISTRIBUTION_BIRTH_YEARS_SQL = _age_sql(
    "CASE WHEN age BETWEEN 10 AND 99 THEN age "
    "WHEN age BETWEEN 1000 AND 9999 AND 2025 - age BETWEEN 0 AND 120 THEN 2025 - age END")

_RACES = ["native", "asian", "black", "hispanic", "white", "pacific", "other"]

# Race answers as shares of included members, plus the share answering any.
RACE_DISTRIBUTION_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{r}' AS race, race_{r} AS answer, CAST(count(*) AS BIGINT) AS members, "
    f"round_even(100.0 * count(*) / (SELECT count(*) FROM {_INCLUDED}), 2) AS pct "
    f"FROM {_INCLUDED} WHERE race_{r} IS NOT NULL GROUP BY race_{r}" for r in _RACES
) + f""" UNION ALL SELECT 'any', true, CAST(count(*) FILTER (WHERE coalesce({', '.join('race_' + r for r in _RACES)}) IS NOT NULL) AS BIGINT),
    round_even(100.0 * count(*) FILTER (WHERE coalesce({', '.join('race_' + r for r in _RACES)}) IS NOT NULL) / count(*), 2)
    FROM {_INCLUDED})"""

# Types among never-activated members and expired non-prospective members.
MEMBERSHIP_TYPE_AUDIT_SQL = """
SELECT DISTINCT 'never_activated' AS audit, membership_type FROM members WHERE activated IS NULL
UNION
SELECT DISTINCT 'expired', membership_type FROM members
WHERE (membership_type IS NULL OR membership_type <> 'Prospective') AND expiration < DATE '2025-01-01'
"""

# One minus expired over members activated over 52 weeks before 2025-01-01.
LIFETIME_RENEWAL_RATE_SQL = """
WITH m AS (SELECT * FROM members WHERE membership_type IS NULL OR membership_type <> 'Prospective')
SELECT CAST(count(*) FILTER (WHERE expiration < DATE '2025-01-01') AS BIGINT) AS expired,
       CAST(count(*) FILTER (WHERE CAST(activated AS TIMESTAMP) < TIMESTAMP '2025-01-01' - INTERVAL 364 DAY) AS BIGINT) AS eligible,
       1.0 - count(*) FILTER (WHERE expiration < DATE '2025-01-01')
             / nullif(count(*) FILTER (WHERE CAST(activated AS TIMESTAMP) < TIMESTAMP '2025-01-01' - INTERVAL 364 DAY), 0) AS rate
FROM m
"""

# Sign-ups and activations per month of 2016-01 to 2024-12.
SIGNUP_FUNNEL_MONTHLY_SQL = """
WITH spine AS (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
s AS (SELECT CAST(date_trunc('month', created) AS DATE) AS month, count(*) AS n FROM members GROUP BY 1),
a AS (SELECT CAST(date_trunc('month', activated) AS DATE) AS month, count(*) AS n FROM members
      WHERE activated IS NOT NULL GROUP BY 1),
j AS (SELECT spine.month, s.n AS sn, a.n AS an FROM spine LEFT JOIN s USING (month) LEFT JOIN a USING (month)),
span AS (SELECT min(month) FILTER (WHERE sn IS NOT NULL) AS s_lo, max(month) FILTER (WHERE sn IS NOT NULL) AS s_hi,
                min(month) FILTER (WHERE an IS NOT NULL) AS a_lo, max(month) FILTER (WHERE an IS NOT NULL) AS a_hi FROM j)
SELECT month,
       CAST(CASE WHEN month BETWEEN s_lo AND s_hi THEN coalesce(sn, 0) END AS BIGINT) AS signups,
       CAST(CASE WHEN month BETWEEN a_lo AND a_hi THEN coalesce(an, 0) END AS BIGINT) AS activations
FROM j, span
"""

# Sign-ups and activations per year, 2016 to 2024.
SIGNUP_FUNNEL_YEARLY_SQL = """
WITH k AS (SELECT * FROM members WHERE year(created) BETWEEN 2016 AND 2024
             AND (activated IS NULL OR year(activated) BETWEEN 2016 AND 2024)),
y AS (SELECT unnest(range(2016, 2025)) AS year)
SELECT CAST(y.year AS INTEGER) AS year,
       CAST((SELECT count(*) FROM k WHERE year(created) = y.year) AS BIGINT) AS signups,
       CAST((SELECT count(*) FROM k WHERE year(activated) = y.year) AS BIGINT) AS activations
FROM y
"""

# Paid, activated new members who paid a fee but never borrowed.
ZOMBIE_MEMBERS_SQL = f"""
SELECT member_id, membership_type, activated FROM members
WHERE membership_type IN ('regular', 'Standard (Annual)', 'Flexible', 'Sustaining (Annual)', 'Standard (Monthly)')
  AND contains(coalesce(warning, ''), 'This member is new')
  AND activated IS NOT NULL AND CAST(activated AS TIMESTAMP) < TIMESTAMP '2025-01-01' - INTERVAL 20 DAY
  AND member_id NOT IN (SELECT member_id FROM ({LOANS_SQL}))
  AND member_id IN (SELECT member_id FROM ledger WHERE transaction_type = 'Membership Fee' AND member_id IS NOT NULL)
"""

# Members by whole years since their last checkout of 2016 to 2023.
MEMBER_RECENCY_SQL = f"""
WITH last AS (SELECT member_id, max(checked_out) AS last FROM ({CHECKOUTS_SQL})
              WHERE checked_out >= TIMESTAMP '2016-01-01' AND checked_out < TIMESTAMP '2024-01-01'
              GROUP BY member_id),
m AS (SELECT i.member_id, l.last FROM {_INCLUDED} i LEFT JOIN last l USING (member_id))
SELECT CAST(floor(round_even((epoch(TIMESTAMP '2025-01-01') - epoch(last)) / 86400.0, 0) / 365.25) AS BIGINT) AS years,
       CAST(count(*) AS BIGINT) AS members
FROM m GROUP BY 1
"""


def box_sql(values: str, by: list[str]) -> str:
    """Box-plot figures of ``v`` per group from a query with columns by + v."""
    keys = ", ".join(by)
    sel = (keys + ", ") if by else ""
    grp = f"GROUP BY {keys}" if by else ""
    join = " AND ".join(f"x.{k} = q.{k}" for k in by) or "true"
    return f"""
    WITH x AS (SELECT * FROM ({values}) WHERE v IS NOT NULL),
    q AS (SELECT {sel} count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
                 quantile_cont(v, 0.75) AS q3 FROM x {grp})
    SELECT {', '.join('q.' + k for k in by) + ', ' if by else ''}CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
           min(x.v) FILTER (WHERE x.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
           max(x.v) FILTER (WHERE x.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
           CAST(count(*) FILTER (WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
    FROM x JOIN q ON {join}
    GROUP BY {', '.join('q.' + k for k in by) + ', ' if by else ''}q.n, q.q1, q.median, q.q3
    """


# Yearly checkout rate by whole years since activation, as box figures.
USAGE_BY_TENURE_SQL = box_sql(f"""
WITH co AS (SELECT member_id, count(*) AS n FROM ({CHECKOUTS_SQL}) WHERE year(checked_out) <> 2015 GROUP BY member_id),
m AS (SELECT member_id, date_diff('day', activated, DATE '2025-01-01') AS days FROM members
      WHERE (membership_type IS NULL OR membership_type <> 'Prospective') AND activated IS NOT NULL)
SELECT CAST(floor(m.days / 365) AS BIGINT) AS tenure,
       CASE WHEN co.n IS NOT NULL AND m.days > 0 THEN 365.0 * co.n / m.days END AS v
FROM m LEFT JOIN co USING (member_id)
""", ["tenure"])

# Members after merging the latest requested edit per member and field.
APPLY_MEMBER_PATCHES_SQL = f"""
WITH m AS ({MEMBERS_SQL}),
w AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id, field ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM member_patches
        WHERE member_id IN (SELECT member_id FROM members)
          AND field IN ('membership_type', 'expiration', 'note', 'warning')) WHERE rn = 1),
j AS (
  SELECT m.*,
         CASE WHEN t.member_id IS NOT NULL THEN t.value ELSE m.membership_type END AS new_type,
         CASE WHEN e.member_id IS NOT NULL AND e.value IS NULL THEN NULL
              WHEN e.member_id IS NOT NULL AND regexp_full_match(e.value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   AND TRY_CAST(e.value AS DATE) IS NOT NULL THEN TRY_CAST(e.value AS DATE)
              ELSE m.expiration END AS new_exp,
         CASE WHEN n.member_id IS NOT NULL THEN n.value ELSE m.note END AS new_note,
         CASE WHEN x.member_id IS NOT NULL THEN x.value ELSE m.warning END AS new_warning
  FROM m
  LEFT JOIN w t ON t.member_id = m.member_id AND t.field = 'membership_type'
  LEFT JOIN w e ON e.member_id = m.member_id AND e.field = 'expiration'
  LEFT JOIN w n ON n.member_id = m.member_id AND n.field = 'note'
  LEFT JOIN w x ON x.member_id = m.member_id AND x.field = 'warning')
SELECT member_id, sex, age, race_native, race_asian, race_black, race_hispanic, race_white, race_pacific,
       race_other, confirmed, created, activated, new_type AS membership_type, last_changed,
       new_exp AS expiration, new_note AS note, new_warning AS warning,
       (new_type IS DISTINCT FROM membership_type) OR (new_exp IS DISTINCT FROM expiration)
         OR (new_note IS DISTINCT FROM note) OR (new_warning IS DISTINCT FROM warning) AS changed
FROM j
"""
