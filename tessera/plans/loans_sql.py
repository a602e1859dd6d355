"""DuckDB statements that state what the loan jobs return, over views named
after the input tables."""

LOAN_COLUMNS_SQL = ("loan_id, member_id, issue_d, addr_state, zip_code, loan_status, loan_amnt, funded_amnt, "
                    "term, int_rate, grade, emp_length, annual_inc, purpose, title, dti")

LOANS_BY_STATE_SQL = """
SELECT addr_state, COUNT(*) AS loans, SUM(loan_amnt) AS amount FROM loans GROUP BY addr_state"""

LOAN_TOTALS_SQL = """
SELECT COUNT(*) AS row_count, COUNT(DISTINCT loan_id) AS distinct_loans, SUM(loan_amnt) AS amount_sum,
       MAX(loan_amnt) AS max_amount, MAX(annual_inc) AS max_income FROM loans"""

LOANS_CENSUS_JOIN_SQL = """
SELECT s.addr_state, s.loans, c.population
FROM (SELECT addr_state, COUNT(*) AS loans FROM loans GROUP BY addr_state) s
LEFT JOIN state_census c ON s.addr_state = c.state"""

LOAN_FEATURE_VECTORS_SQL = """
SELECT loan_id, [loan_amnt, annual_inc, dti] AS features FROM loans
WHERE loan_amnt IS NOT NULL AND annual_inc IS NOT NULL AND dti IS NOT NULL"""

LOAN_SAMPLE_SPLIT_SQL = """
SELECT loan_id,
       CASE WHEN ('0x' || substr(md5('123:' || CAST(loan_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.01
            THEN 'sample' ELSE 'rest' END AS side
FROM loans"""

LOAN_UPDATE_AUDIT_SQL = """
SELECT u.update_id, u.loan_id, u.batch_no, u.op, l.loan_status AS old_status, u.loan_status AS new_status,
       l.loan_amnt AS old_amnt, u.loan_amnt AS new_amnt
FROM loan_updates u JOIN loans l ON u.loan_id = l.loan_id"""

LOANS_DELETE_WHERE_SQL = f"""
SELECT {LOAN_COLUMNS_SQL} FROM loans WHERE loan_status IS NULL OR loan_status <> 'Charged Off'"""

LOANS_UPDATE_WHERE_SQL = f"""
SELECT loan_id, member_id, issue_d, upper(trim(addr_state, ' ')) AS addr_state, zip_code, loan_status, loan_amnt,
       funded_amnt, term, int_rate, grade, emp_length, annual_inc, purpose, title, dti FROM loans"""

LOAN_CATEGORICAL_STATS_SQL = """
WITH long AS (
  SELECT 'grade' AS column_name, grade AS x FROM loans UNION ALL
  SELECT 'term', term FROM loans UNION ALL
  SELECT 'loan_status', loan_status FROM loans UNION ALL
  SELECT 'purpose', purpose FROM loans
),
vc AS (SELECT column_name, x, COUNT(*) AS cnt FROM long WHERE x IS NOT NULL GROUP BY ALL),
per AS (SELECT column_name, COUNT(*) AS num_categories, MAX(cnt) AS top FROM vc GROUP BY ALL),
modes AS (
  SELECT vc.column_name, MIN(x COLLATE "binary") AS mode, COUNT(*) AS num_modes
  FROM vc JOIN per ON vc.column_name = per.column_name AND vc.cnt = per.top GROUP BY ALL
),
names AS (SELECT unnest(['grade', 'term', 'loan_status', 'purpose']) AS column_name)
SELECT n.column_name, COALESCE(p.num_categories, 0) AS num_categories, m.mode, COALESCE(m.num_modes, 0) AS num_modes
FROM names n LEFT JOIN per p USING (column_name) LEFT JOIN modes m USING (column_name)"""

_SCALE_LONG = r"""
long AS (
  SELECT 'loan_amnt' AS column_name, loan_amnt AS x FROM loans UNION ALL
  SELECT 'annual_inc', annual_inc FROM loans UNION ALL
  SELECT 'dti', dti FROM loans UNION ALL
  SELECT 'int_rate_num', TRY_CAST(regexp_replace(replace(int_rate, ' ', ''), '%$', '') AS DOUBLE) FROM loans
)"""

LOAN_SCALE_STATS_SQL = "WITH " + _SCALE_LONG + """,
base AS (SELECT column_name, COUNT(x) AS n, AVG(x) AS mean FROM long GROUP BY ALL),
mom AS (
  SELECT l.column_name, MIN(x) AS mn, MAX(x) AS mx, VAR_SAMP(x) AS var, STDDEV_SAMP(x) AS s,
         SUM(power(x - b.mean, 3)) / ANY_VALUE(b.n) AS m3, SUM(power(x - b.mean, 4)) / ANY_VALUE(b.n) AS m4,
         MEDIAN(x) AS median
  FROM long l JOIN base b USING (column_name) WHERE x IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT l.column_name, x, b.n, row_number() OVER (PARTITION BY l.column_name ORDER BY x) AS i
  FROM long l JOIN base b USING (column_name) WHERE x IS NOT NULL
),
iq AS (
  SELECT column_name, SUM(x * greatest(0, least(i, 3 * n / 4.0) - greatest(i - 1, n / 4.0))) / (ANY_VALUE(n) / 2.0) AS iqm
  FROM ranked GROUP BY ALL
),
j AS (
  SELECT b.column_name, CAST(b.n AS DOUBLE) AS n, b.mean, m.mn, m.mx, m.var, m.s, m.m3, m.m4, m.median, iq.iqm
  FROM (SELECT unnest(['loan_amnt', 'annual_inc', 'dti', 'int_rate_num']) AS column_name) names
  LEFT JOIN base b USING (column_name) LEFT JOIN mom m USING (column_name) LEFT JOIN iq USING (column_name)
)
SELECT column_name, statistic, value FROM j,
LATERAL (VALUES
  ('min', mn), ('max', mx), ('range', mx - mn), ('mean', mean), ('variance', var), ('std_dev', s),
  ('std_error', s / sqrt(n)), ('coeff_variation', CASE WHEN mean <> 0 THEN s / mean END),
  ('skewness', CASE WHEN s > 0 THEN m3 / power(s, 3) END),
  ('kurtosis', CASE WHEN s > 0 THEN m4 / power(s, 4) - 3 END),
  ('se_skewness', CASE WHEN n > 2 THEN sqrt(6 * n * (n - 1) / ((n - 2) * (n + 1) * (n + 3))) END),
  ('se_kurtosis', CASE WHEN n > 3 THEN sqrt(24 * n * power(n - 1, 2) / ((n - 3) * (n - 2) * (n + 3) * (n + 5))) END),
  ('median', median), ('iqm', CASE WHEN n > 0 THEN iqm END)
) AS t(statistic, value)"""

LOAN_PROFILE_SQL = "WITH scale AS (" + LOAN_SCALE_STATS_SQL + "), cat AS (" + LOAN_CATEGORICAL_STATS_SQL + """)
SELECT column_name, 1 AS kind, statistic, value, CAST(NULL AS VARCHAR) AS text_value FROM scale
UNION ALL SELECT column_name, 2, 'num_categories', CAST(num_categories AS DOUBLE), NULL FROM cat
UNION ALL SELECT column_name, 2, 'mode', NULL, mode FROM cat
UNION ALL SELECT column_name, 2, 'num_modes', CAST(num_modes AS DOUBLE), NULL FROM cat"""


def corrected_loans_sql(last_batch: str) -> str:
    """The loan table after every correction batch up to ``last_batch`` (a SQL
    expression). Per loan, the last batch touching it decides: a delete
    removes it; an upsert sets the corrected columns and keeps the other
    columns from the original loan only if the loan existed originally and
    no earlier batch deleted it (an insert after a delete starts empty)."""
    return f"""
WITH base AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id) AS rn FROM loans) WHERE rn = 1),
per_batch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, batch_no ORDER BY changed_at DESC, update_id DESC) AS rn
    FROM loan_updates WHERE batch_no <= ({last_batch})
  ) WHERE rn = 1
),
last_op AS (
  SELECT p.*, EXISTS (SELECT 1 FROM per_batch d WHERE d.loan_id = p.loan_id AND d.batch_no < p.batch_no AND d.op = 'delete') AS deleted_before
  FROM per_batch p
  WHERE p.batch_no = (SELECT MAX(q.batch_no) FROM per_batch q WHERE q.loan_id = p.loan_id)
)
SELECT b.loan_id, b.member_id, b.issue_d, b.addr_state, b.zip_code, b.loan_status, b.loan_amnt, b.funded_amnt,
       b.term, b.int_rate, b.grade, b.emp_length, b.annual_inc, b.purpose, b.title, b.dti
FROM base b WHERE b.loan_id NOT IN (SELECT loan_id FROM last_op)
UNION ALL
SELECT o.loan_id,
       CASE WHEN keep THEN b.member_id END, CASE WHEN keep THEN b.issue_d END, o.addr_state,
       CASE WHEN keep THEN b.zip_code END, o.loan_status, o.loan_amnt,
       CASE WHEN keep THEN b.funded_amnt END, CASE WHEN keep THEN b.term END, o.int_rate,
       CASE WHEN keep THEN b.grade END, CASE WHEN keep THEN b.emp_length END,
       CASE WHEN keep THEN b.annual_inc END, CASE WHEN keep THEN b.purpose END,
       CASE WHEN keep THEN b.title END, CASE WHEN keep THEN b.dti END
FROM (SELECT *, (NOT deleted_before AND loan_id IN (SELECT loan_id FROM base)) AS keep FROM last_op WHERE op = 'upsert') o
LEFT JOIN base b ON o.loan_id = b.loan_id"""


LOAN_TABLE_UPSERT_SQL = corrected_loans_sql("SELECT MAX(batch_no) FROM loan_updates")
LOAN_MERGE_BATCH_SQL = corrected_loans_sql("1")
TABLE_READ_VERSION_SQL = corrected_loans_sql("SELECT COALESCE(MAX(batch_no), 0) FROM loan_updates WHERE batch_no <= 5")
TABLE_READ_AS_OF_SQL = corrected_loans_sql(
    "SELECT COALESCE(MAX(batch_no), 0) FROM (SELECT batch_no, MAX(changed_at) AS t FROM loan_updates GROUP BY batch_no) "
    "WHERE t <= TIMESTAMPTZ '2018-03-01 00:00:00+00'"
)

# Every version is built in full from the loans and their latest correction up to it.
LOAN_DEFAULT_VINTAGES_SQL = """
WITH base AS (SELECT loan_id, any_value(issue_d) AS issue_d, any_value(loan_status) AS loan_status FROM loans GROUP BY loan_id),
versions AS (SELECT 0 AS version UNION SELECT batch_no FROM loan_updates),
per_batch AS (
  SELECT * FROM loan_updates QUALIFY row_number() OVER (PARTITION BY loan_id, batch_no ORDER BY changed_at DESC, update_id DESC) = 1
),
last_op AS (
  SELECT v.version, p.loan_id, p.op, p.loan_status,
         EXISTS (SELECT 1 FROM per_batch d WHERE d.loan_id = p.loan_id AND d.batch_no < p.batch_no AND d.op = 'delete') AS deleted_before
  FROM versions v JOIN per_batch p ON p.batch_no <= v.version
  QUALIFY row_number() OVER (PARTITION BY v.version, p.loan_id ORDER BY p.batch_no DESC) = 1
),
held AS (
  SELECT v.version, b.issue_d, b.loan_status FROM versions v CROSS JOIN base b
  WHERE NOT EXISTS (SELECT 1 FROM last_op l WHERE l.version = v.version AND l.loan_id = b.loan_id)
  UNION ALL
  SELECT l.version, CASE WHEN NOT deleted_before THEN b.issue_d END, l.loan_status
  FROM last_op l LEFT JOIN base b USING (loan_id) WHERE l.op = 'upsert'
),
counted AS (
  SELECT version, issue_d, COUNT(loan_status) AS loans, COUNT(*) FILTER (WHERE loan_status IN ('Charged Off', 'Default')) AS bad
  FROM held GROUP BY ALL
)
SELECT version, issue_d, loans, bad, CASE WHEN loans > 0 THEN bad / loans END AS share FROM counted"""

_STATE_V0 = "SELECT addr_state, COUNT(*) AS count FROM loans GROUP BY addr_state"

STATE_COUNTS_SCHEMA_CHECK_SQL = _STATE_V0

STATE_COUNTS_EVOLVE_SCHEMA_SQL = f"""
WITH v0 AS ({_STATE_V0}),
u AS (SELECT addr_state, count, ('0x' || substr(md5('10:' || COALESCE(addr_state, '')), 1, 8))::BIGINT / 4294967296.0 AS u FROM v0)
SELECT addr_state, count, CAST(NULL AS DOUBLE) AS amount FROM v0
UNION ALL
SELECT addr_state, CAST(floor(u * count) AS BIGINT), u * 10000 * count FROM u"""

TIMELINE_CTES = f"""
WITH v0 AS ({_STATE_V0}),
top AS (SELECT addr_state, row_number() OVER (ORDER BY count DESC, addr_state COLLATE "binary") AS r FROM v0 WHERE addr_state IS NOT NULL),
a AS (SELECT addr_state FROM top WHERE r = 1), b AS (SELECT addr_state FROM top WHERE r = 2),
c AS (SELECT addr_state FROM top WHERE r = 3), d AS (SELECT addr_state FROM top WHERE r = 4),
v6 AS (SELECT * FROM v0 UNION ALL SELECT (SELECT addr_state FROM a), 450 FROM range(6)),
v7 AS (SELECT * FROM v6 WHERE addr_state IS NULL OR addr_state <> (SELECT addr_state FROM a)),
v8 AS (SELECT addr_state, CASE WHEN addr_state = (SELECT addr_state FROM b) THEN 2700 ELSE count END AS count FROM v7),
src AS (SELECT (SELECT addr_state FROM a) AS addr_state, 10 AS count UNION ALL
        SELECT (SELECT addr_state FROM c), 2500 UNION ALL SELECT (SELECT addr_state FROM d), NULL),
v9 AS (
  SELECT v8.addr_state, CASE WHEN s.addr_state IS NOT NULL THEN s.count ELSE v8.count END AS count
  FROM v8 LEFT JOIN src s ON v8.addr_state = s.addr_state
  UNION ALL SELECT * FROM src WHERE addr_state NOT IN (SELECT addr_state FROM v8 WHERE addr_state IS NOT NULL)
)"""

LOAN_STATE_TIMELINE_SQL = TIMELINE_CTES + """
SELECT 0 AS version, 'create' AS operation, COUNT(*) AS rows, CAST(SUM(count) AS BIGINT) AS total_count FROM v0
UNION ALL SELECT k, 'append', (SELECT COUNT(*) FROM v0) + k, CAST((SELECT SUM(count) FROM v0) + 450 * k AS BIGINT) FROM range(1, 7) t(k)
UNION ALL SELECT 7, 'delete', COUNT(*), CAST(SUM(count) AS BIGINT) FROM v7
UNION ALL SELECT 8, 'update', COUNT(*), CAST(SUM(count) AS BIGINT) FROM v8
UNION ALL SELECT 9, 'merge', COUNT(*), CAST(SUM(count) AS BIGINT) FROM v9"""

_FIT_ROWS = TIMELINE_CTES + """,
versions AS (SELECT 0 AS version, * FROM v0 UNION ALL SELECT 6, * FROM v6 UNION ALL SELECT 9, * FROM v9),
rows AS (SELECT v.version, v.addr_state, v.count AS y, CAST(c.population AS DOUBLE) AS x
         FROM versions v JOIN state_census c ON v.addr_state = c.state
         WHERE v.count IS NOT NULL AND c.population IS NOT NULL)"""

LOAN_REGRESSION_BY_VERSION_SQL = _FIT_ROWS + """,
fit AS (SELECT version, COUNT(*) AS n, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, var_pop(x) AS vx FROM rows GROUP BY version)
SELECT f.version, f.n AS n_rows,
       CASE WHEN f.n >= 2 AND f.vx > 0 THEN f.a END AS intercept,
       CASE WHEN f.n >= 2 AND f.vx > 0 THEN f.b END AS slope,
       CASE WHEN f.n >= 2 AND f.vx > 0 THEN sqrt(AVG(power(r.y - f.a - f.b * r.x, 2))) END AS rmse
FROM fit f JOIN rows r USING (version) GROUP BY f.version, f.n, f.a, f.b, f.vx"""

LOAN_RIDGE_RESIDUALS_SQL = _FIT_ROWS + """,
t AS (SELECT AVG(x) AS mx, AVG(y) AS my, SUM((x - (SELECT AVG(x) FROM rows WHERE version = 0)) * (y - (SELECT AVG(y) FROM rows WHERE version = 0))) AS sxy,
             SUM(power(x - (SELECT AVG(x) FROM rows WHERE version = 0), 2)) AS sxx FROM rows WHERE version = 0),
w AS (SELECT sxy / (sxx + 1.0) AS w, my - sxy / (sxx + 1.0) * mx AS b FROM t),
scored AS (SELECT CASE WHEN version = 0 THEN 'train' ELSE 'test' END AS set, addr_state, CAST(y AS BIGINT) AS label,
                  (SELECT b FROM w) + (SELECT w FROM w) * x AS prediction FROM rows WHERE version IN (0, 9)),
sets AS (SELECT set, AVG(label) AS m FROM scored GROUP BY set),
r2 AS (SELECT s.set, 1 - SUM(power(s.label - s.prediction, 2)) / SUM(power(s.label - t.m, 2)) AS r2
       FROM scored s JOIN sets t USING (set) GROUP BY s.set)
SELECT s.set, s.addr_state, s.label, s.prediction, s.label - s.prediction AS residual, r2.r2
FROM scored s JOIN r2 USING (set)"""

LOAN_OUTCOMES_BY_GRADE_SQL = """
SELECT grade, COUNT(*) AS loans, COUNT(loan_status) AS known_status,
       COUNT(*) FILTER (WHERE loan_status IN ('Charged Off', 'Default')) / NULLIF(COUNT(loan_status), 0) AS bad_share
FROM loans GROUP BY grade"""

LOAN_STATE_STREAM_HOT_TOTAL_SQL = """
WITH s AS (SELECT addr_state, COUNT(*) AS n FROM loans WHERE addr_state IS NOT NULL
           GROUP BY 1 ORDER BY n DESC, addr_state COLLATE "binary" LIMIT 1)
SELECT l.addr_state, COUNT(*) AS loans, SUM(l.loan_amnt) AS amount FROM loans l JOIN s USING (addr_state) GROUP BY 1"""
