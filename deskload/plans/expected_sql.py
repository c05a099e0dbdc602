"""SQL statements that state what the jobs in :mod:`deskload.plans.jobs` return.

They are written independently of the Spark plans, for DuckDB over the input
tables registered as views under their names (``tickets``, ``ticket_changes``,
``ticket_snapshot``, ``score_settings``), and the test suite compares each job
with its statement.  Intervals are matched by a range join here, where the
Spark plans compute interval numbers; the statistics follow the same formulas,
including both two-decimal rounding rules.
"""

from __future__ import annotations

import datetime as dt

from deskload.functions.student_t import t_critical

AS_OF = dt.date(2018, 4, 1)
PERIOD, INTERVAL = 63, 7
ALPHA = 0.05


def finished_sql(fields: list[str], source: str = "tickets") -> str:
    return (
        f"SELECT id, CAST(updated_at AS DATE) AS updated, {', '.join(fields)} "
        f"FROM {source} WHERE status IN ('closed', 'solved')"
    )


def r2(x: str) -> str:
    """Scale by 100, round half to even, divide by 100."""
    return f"(round_even(({x}) * 100.0, 0) / 100.0)"


def p2(c: str) -> str:
    """Round the exact binary value of column ``c`` to two decimals, halves to even."""
    p = f"({c} * 100.0)"
    k = f"({c} * 134217729.0)"
    hi = f"({k} - ({k} - {c}))"
    e = f"(({hi} * 100.0 - {p}) + ({c} - {hi}) * 100.0)"
    half = f"({p} - floor({p}) = 0.5)"
    return (
        f"(CASE WHEN {half} AND {e} > 0 THEN floor({p}) + 1 "
        f"WHEN {half} AND {e} < 0 THEN floor({p}) ELSE round_even({p}, 0) END / 100.0)"
    )


def t_values(alpha: float, max_df: int) -> str:
    rows = ", ".join(f"({k}, {t_critical(alpha, k)!r})" for k in range(1, max_df + 1))
    return f"(VALUES {rows}) AS tv(df, t)"


CLASSIFY = (
    "CASE WHEN lo = 0 AND hi = 0 AND c = 0 THEN 0 "
    "WHEN c >= 0 AND c < lo THEN 0 "
    "WHEN c >= lo AND c <= hi THEN 1 ELSE 2 END"
)


# ------------------------------------------------------------------ dense


def dense_spread_sql(n: int) -> str:
    """CTE chain from ``ser`` (keys, current count, history) to ``dstats``."""
    return f"""d1 AS (
  SELECT *, list_sum(history) / {float(n - 1)} AS mean,
         CAST(list_aggregate(history, 'median') AS DOUBLE) AS median
  FROM ser
),
d2 AS (SELECT *, {r2('mean')} AS mean_rounded FROM d1),
d3 AS (
  SELECT *, {r2(r2(f"list_sum(list_transform(history, lambda x: {r2('(x - mean_rounded) * (x - mean_rounded)')}))") + f" / {float(n - 1)}")} AS variance
  FROM d2
),
d4 AS (SELECT *, sqrt(variance) AS std_raw FROM d3),
d5 AS (SELECT *, {p2('std_raw')} AS std FROM d4),
d6 AS (SELECT *, std / sqrt({float(n)}) AS sem_raw FROM d5),
dstats AS (SELECT *, {p2('sem_raw')} AS sem FROM d6)"""


def dense_stats_sql(
    finished: str,
    entity: str = "assignee_id",
    dims: tuple[str, ...] = ("status",),
    as_of: dt.date = AS_OF,
    period: int = PERIOD,
    interval: int = INTERVAL,
) -> str:
    """CTE chain ending in ``dstats``: keys, series and dense statistics."""
    n = period // interval
    start = as_of - dt.timedelta(days=period)
    keys = [entity, *dims]
    dim_ctes = ",\n".join(
        f"dim_{d} AS (SELECT DISTINCT {d} FROM fin WHERE {d} IS NOT NULL)" for d in dims
    )
    on = " AND ".join(f"f.{k} = g.{k}" for k in keys)
    gkeys = ", ".join(f"g.{k}" for k in keys)
    klist = ", ".join(keys)
    return f"""
fin AS ({finished}),
ent AS (SELECT DISTINCT {entity} FROM fin WHERE {entity} IS NOT NULL),
{dim_ctes},
grid AS (SELECT * FROM ent{''.join(f', dim_{d}' for d in dims)}),
iv AS (
  SELECT CAST(i AS INTEGER) AS i,
         DATE '{start}' + CAST(i * {interval} AS INTEGER) AS lo_day,
         DATE '{start}' + CAST((i + 1) * {interval} AS INTEGER) AS hi_day
  FROM range({n}) r(i)
),
cnt AS (
  SELECT {gkeys}, iv.i, count(DISTINCT f.id) AS n
  FROM grid g CROSS JOIN iv
  LEFT JOIN fin f ON {on} AND f.updated BETWEEN iv.lo_day AND iv.hi_day
  GROUP BY {gkeys}, iv.i
),
ser AS (
  SELECT {klist},
         max(n) FILTER (WHERE i = {n - 1}) AS c,
         list(n ORDER BY i) FILTER (WHERE i < {n - 1}) AS history
  FROM cnt GROUP BY {klist}
),
{dense_spread_sql(n)}"""


def dense_band_sql(n: int, robust: bool, alpha: float | None) -> tuple[str, str]:
    centre = "median" if robust else "mean"
    half = "sem" if alpha is None else f"({t_critical(alpha, n - 2)!r} * std / sqrt({float(n - 1)}))"
    return (
        f"CAST(trunc({centre} - {half}) AS BIGINT)",
        f"CAST(trunc({centre} + {half}) AS BIGINT)",
    )


def dense_detail_sql(
    finished: str,
    entity: str = "assignee_id",
    dims: tuple[str, ...] = ("status",),
    robust: bool = False,
    alpha: float | None = None,
    as_of: dt.date = AS_OF,
    period: int = PERIOD,
    interval: int = INTERVAL,
) -> str:
    n = period // interval
    lo, hi = dense_band_sql(n, robust, alpha)
    keys = ", ".join([entity, *dims])
    return f"""WITH {dense_stats_sql(finished, entity, dims, as_of, period, interval)},
banded AS (SELECT *, {lo} AS lo, {hi} AS hi FROM dstats)
SELECT {keys}, CAST(c AS BIGINT) AS count_last_period,
       mean_rounded AS count_mean_calc_period, sem AS count_sem_calc_period,
       CAST({CLASSIFY} AS INTEGER) AS score_value
FROM banded"""


# ----------------------------------------------------------------- sparse


def sparse_stats_sql(
    finished: str,
    robust: bool = False,
    as_of: dt.date = AS_OF,
    period: int = PERIOD,
    interval: int = INTERVAL,
) -> str:
    """CTE chain ending in ``sstats``: active groups with k, centre, std and sem."""
    n = period // interval
    keys = "assignee_id, status, channel"
    centre = "median(ticket_count)" if robust else "avg(ticket_count)"
    return f"""
fin AS ({finished}),
aged AS (
  SELECT *, date_diff('day', updated, DATE '{as_of}') AS age
  FROM fin WHERE assignee_id IS NOT NULL AND channel IS NOT NULL
),
cnt AS (
  SELECT {keys}, CAST(floor(age / {interval}) AS INTEGER) AS bucket, count(DISTINCT id) AS ticket_count
  FROM aged WHERE age >= 0 AND age < {period} GROUP BY ALL
),
cur AS (SELECT {keys}, ticket_count AS c FROM cnt WHERE bucket = 0),
hist AS (
  SELECT {keys}, count(*) AS k, CAST({centre} AS DOUBLE) AS centre
  FROM cnt WHERE bucket > 0 GROUP BY ALL
),
dev AS (
  SELECT {keys}, sum((cnt.ticket_count - hist.centre) * (cnt.ticket_count - hist.centre)) AS ssd
  FROM cnt JOIN hist USING (assignee_id, status, channel) WHERE bucket > 0 GROUP BY ALL
),
sstats AS (
  SELECT cur.assignee_id, cur.status, cur.channel, cur.c,
         CAST(coalesce(hist.k, 0) AS INTEGER) AS history_size,
         coalesce(hist.centre, 0.0) AS centre,
         sqrt(coalesce(dev.ssd, 0.0) / {float(n - 1)}) AS std,
         sqrt(coalesce(dev.ssd, 0.0) / {float(n - 1)}) / sqrt({float(n)}) AS sem
  FROM cur
  LEFT JOIN hist USING (assignee_id, status, channel)
  LEFT JOIN dev USING (assignee_id, status, channel)
)"""


def sparse_band_sql(alpha: float | None) -> tuple[str, str, str]:
    """(lo, hi, extra join) for the sparse band."""
    if alpha is None:
        return "centre - sem", "centre + sem", ""
    half = "t * std / sqrt(history_size)"
    return (
        f"CASE WHEN history_size >= 2 THEN centre - {half} END",
        f"CASE WHEN history_size >= 2 THEN centre + {half} END",
        f"LEFT JOIN {t_values(alpha, PERIOD // INTERVAL + 1)} ON tv.df = history_size - 1",
    )


def sparse_detail_sql(
    finished: str,
    robust: bool = False,
    alpha: float | None = None,
    as_of: dt.date = AS_OF,
    period: int = PERIOD,
    interval: int = INTERVAL,
) -> str:
    lo, hi, join = sparse_band_sql(alpha)
    return f"""WITH {sparse_stats_sql(finished, robust, as_of, period, interval)},
banded AS (SELECT sstats.*, {lo} AS lo, {hi} AS hi FROM sstats {join})
SELECT assignee_id, status, channel, CAST(c AS BIGINT) AS count_last_period,
       centre AS count_mean_calc_period, sem AS count_sem_calc_period,
       CAST({CLASSIFY} AS INTEGER) AS score_value
FROM banded"""


def total_sql(detail: str, entity: str = "assignee_id") -> str:
    return f"SELECT {entity}, avg(score_value) AS score_value FROM ({detail}) d GROUP BY {entity}"


def compare_sql(mean_sem: str, median_sem: str, mean_t: str) -> str:
    return f"""SELECT a.assignee_id, a.score_value, b.score_value AS score_value_robust,
       c.score_value AS score_value_Student
FROM ({total_sql(mean_sem)}) a
JOIN ({total_sql(median_sem)}) b USING (assignee_id)
JOIN ({total_sql(mean_t)}) c USING (assignee_id)"""


# ------------------------------------------------------ statements by job

_STATUS = finished_sql(["assignee_id", "status"])
_CHANNEL = finished_sql(["assignee_id", "status", "channel"])

SCORE_BY_STATUS = dense_detail_sql(_STATUS)
SCORE_BY_STATUS_ROBUST = dense_detail_sql(_STATUS, robust=True)
SCORE_BY_STATUS_STUDENT = dense_detail_sql(_STATUS, alpha=ALPHA)
SCORE_BY_STATUS_ROBUST_STUDENT = dense_detail_sql(_STATUS, robust=True, alpha=ALPHA)
SCORE_BY_STATUS_TOTAL = total_sql(SCORE_BY_STATUS)
COMPARE_METHODS_BY_STATUS = compare_sql(SCORE_BY_STATUS, SCORE_BY_STATUS_ROBUST, SCORE_BY_STATUS_STUDENT)

SCORE_BY_CHANNEL = sparse_detail_sql(_CHANNEL)
SCORE_BY_CHANNEL_ROBUST = sparse_detail_sql(_CHANNEL, robust=True)
SCORE_BY_CHANNEL_STUDENT = sparse_detail_sql(_CHANNEL, alpha=ALPHA)
SCORE_BY_CHANNEL_ROBUST_STUDENT = sparse_detail_sql(_CHANNEL, robust=True, alpha=ALPHA)
SCORE_BY_CHANNEL_TOTAL = total_sql(SCORE_BY_CHANNEL)
COMPARE_METHODS_BY_CHANNEL = compare_sql(
    SCORE_BY_CHANNEL, SCORE_BY_CHANNEL_ROBUST, SCORE_BY_CHANNEL_STUDENT
)

SCORE_BY_STATUS_CHANNEL_DENSE = dense_detail_sql(_CHANNEL, dims=("status", "channel"))
SCORE_PROJECTS_BY_STATUS = dense_detail_sql(
    finished_sql(["id_project", "status"]), entity="id_project"
)

KEY_GRID = f"""WITH fin AS ({_STATUS})
SELECT a.assignee_id, s.status
FROM (SELECT DISTINCT assignee_id FROM fin WHERE assignee_id IS NOT NULL) a,
     (SELECT DISTINCT status FROM fin) s"""

_DENSE_STATS = dense_stats_sql(_STATUS)

DENSE_COUNTS = f"""WITH {_DENSE_STATS}
SELECT assignee_id, status, i AS interval_index, lo_day AS interval_start, hi_day AS interval_end,
       CAST(n AS BIGINT) AS ticket_count
FROM cnt JOIN iv USING (i)"""

COUNT_SERIES_DENSE = f"""WITH {_DENSE_STATS}
SELECT assignee_id, status, CAST(c AS BIGINT) AS count_last_period,
       CAST(history AS BIGINT[]) AS history
FROM ser"""

HISTORY_STATS_DENSE = f"""WITH {_DENSE_STATS}
SELECT assignee_id, status, mean, median, mean_rounded, variance, std, sem FROM dstats"""

_N = PERIOD // INTERVAL
_lo, _hi = dense_band_sql(_N, False, None)
BANDS_DENSE = f"""WITH {_DENSE_STATS}
SELECT assignee_id, status, {_lo} AS lo, {_hi} AS hi FROM dstats"""

_SPARSE_STATS = sparse_stats_sql(_CHANNEL)

SPARSE_COUNTS = f"""WITH {_SPARSE_STATS}
SELECT assignee_id, status, channel, bucket, CAST(ticket_count AS BIGINT) AS ticket_count FROM cnt"""

COUNT_SERIES_SPARSE = f"""WITH {_SPARSE_STATS}
SELECT cur.assignee_id, cur.status, cur.channel, CAST(cur.c AS BIGINT) AS count_last_period,
       CAST(coalesce(list(cnt.ticket_count ORDER BY cnt.bucket) FILTER (WHERE cnt.bucket > 0), []) AS BIGINT[]) AS history
FROM cur JOIN cnt USING (assignee_id, status, channel)
GROUP BY cur.assignee_id, cur.status, cur.channel, cur.c"""

HISTORY_STATS_SPARSE = f"""WITH {_SPARSE_STATS}
SELECT assignee_id, status, channel, history_size, centre, std, sem FROM sstats"""

BANDS_SPARSE = f"""WITH {_SPARSE_STATS}
SELECT assignee_id, status, channel, centre - sem AS lo, centre + sem AS hi FROM sstats"""

COMPARE_SCORERS_BY_CHANNEL = f"""SELECT s.assignee_id, s.status, s.channel, s.count_last_period,
       s.score_value AS sparse_score, d.score_value AS dense_score,
       s.score_value = d.score_value AS agree
FROM ({SCORE_BY_CHANNEL}) s
JOIN ({SCORE_BY_STATUS_CHANNEL_DENSE}) d USING (assignee_id, status, channel)"""

OVER_LOADED_GROUPS = f"SELECT * FROM ({SCORE_BY_STATUS}) d WHERE score_value = 2"

METHOD_DISAGREEMENT = f"""SELECT assignee_id, score_value, score_value_robust, score_value_Student,
       greatest(score_value, score_value_robust, score_value_Student)
         - least(score_value, score_value_robust, score_value_Student) AS spread
FROM ({COMPARE_METHODS_BY_STATUS}) m
WHERE NOT (score_value = score_value_robust AND score_value_robust = score_value_Student)"""

IDLE_AGENTS = f"""WITH {_DENSE_STATS},
scored AS ({SCORE_BY_STATUS})
SELECT ser.assignee_id, CAST(sum(list_sum(history)) AS BIGINT) AS history_total,
       avg(scored.score_value) AS score_value
FROM ser JOIN scored USING (assignee_id, status)
GROUP BY ser.assignee_id
HAVING max(ser.c) = 0 AND sum(list_sum(history)) > 0"""


def _distribution(dense: dict[str, str], sparse: dict[str, str]) -> str:
    parts = []
    for scorer, by_method in (("dense", dense), ("sparse", sparse)):
        for method, sql in by_method.items():
            parts.append(f"SELECT '{scorer}' AS scorer, '{method}' AS method, score_value FROM ({sql}) x")
    union = "\nUNION ALL\n".join(parts)
    methods = ", ".join(f"('{m}')" for m in dense)
    return f"""WITH scored AS ({union}),
frame AS (
  SELECT s.scorer, m.method, CAST(v.score_value AS INTEGER) AS score_value
  FROM (VALUES ('dense'), ('sparse')) s(scorer), (VALUES {methods}) m(method),
       (VALUES (0), (1), (2)) v(score_value)
)
SELECT f.scorer, f.method, f.score_value, CAST(count(s.score_value) AS BIGINT) AS rows
FROM frame f LEFT JOIN scored s USING (scorer, method, score_value)
GROUP BY f.scorer, f.method, f.score_value"""


SCORE_DISTRIBUTION = _distribution(
    {
        "mean_sem": SCORE_BY_STATUS,
        "median_sem": SCORE_BY_STATUS_ROBUST,
        "mean_t": SCORE_BY_STATUS_STUDENT,
        "median_t": SCORE_BY_STATUS_ROBUST_STUDENT,
    },
    {
        "mean_sem": SCORE_BY_CHANNEL,
        "median_sem": SCORE_BY_CHANNEL_ROBUST,
        "mean_t": SCORE_BY_CHANNEL_STUDENT,
        "median_t": SCORE_BY_CHANNEL_ROBUST_STUDENT,
    },
)

TICKET_EXTRACT = """SELECT id, CAST(created_at AS DATE) AS created, CAST(updated_at AS DATE) AS updated,
       assignee_id, status
FROM tickets WHERE status IN ('closed', 'solved')"""

TICKET_EXTRACT_CHANNEL = """SELECT id, CAST(created_at AS DATE) AS created, CAST(updated_at AS DATE) AS updated,
       assignee_id, status, channel
FROM tickets WHERE status IN ('closed', 'solved')"""

SETTINGS_VALIDATE = """WITH s AS (
  SELECT *, CASE WHEN interval_days >= 1 THEN CAST(floor(period_days / interval_days) AS INTEGER) END AS n
  FROM score_settings
),
r AS (
  SELECT run_id, n,
    CASE WHEN as_of IS NULL THEN 'no anchor'
         WHEN interval_days IS NULL OR interval_days < 1 THEN 'interval'
         WHEN n < 2 THEN 'too few intervals'
         WHEN alpha IS NOT NULL AND NOT (alpha > 0 AND alpha < 1) THEN 'alpha'
         WHEN NOT by_channel AND alpha IS NOT NULL AND n < 3 THEN 'too few intervals for t'
    END AS reason
  FROM s
)
SELECT run_id, reason IS NULL AS valid, reason, n AS n_intervals FROM r"""

TICKET_CHANGES_DEDUP = "SELECT DISTINCT * FROM ticket_changes"

# Ties on the latest update are broken by the other columns in table order,
# greater values first and NULL last, as the Spark job's struct maximum does.
_TICKET_COLUMNS = (
    "created_at type subject description status requester_id submitter_id assignee_id "
    "id_project id_invoice channel country manual_category auto_category subcategory "
    "feedback_score feedback_comment"
).split()


def _latest_order(columns):
    return ", ".join(["updated_at DESC"] + [f"{c} DESC NULLS LAST" for c in columns])


TICKET_LATEST_VERSION = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_latest_order(_TICKET_COLUMNS)}) AS rn
  FROM (SELECT DISTINCT * FROM tickets) t
) WHERE rn = 1"""

TICKET_UPSERT = f"""WITH start AS (
  SELECT id, created_at, updated_at, status, assignee_id, channel FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY {_latest_order(["created_at", "status", "assignee_id", "channel"])}
    ) AS rn FROM tickets
  ) WHERE rn = 1
),
ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM ticket_changes) c
  ) WHERE rn = 1
),
merged AS (
  SELECT s.*, e.ticket_id, e.op, e.changed_at, e.created_at AS e_created_at, e.status AS e_status,
         e.assignee_id AS e_assignee_id, e.channel AS e_channel,
         e.ticket_id IS NOT NULL AND (s.id IS NULL OR e.changed_at > s.updated_at) AS newer
  FROM start s FULL OUTER JOIN ev e ON s.id = e.ticket_id
)
SELECT CASE WHEN newer THEN ticket_id ELSE id END AS id,
       CASE WHEN newer THEN e_created_at ELSE created_at END AS created_at,
       CASE WHEN newer THEN changed_at ELSE updated_at END AS updated_at,
       CASE WHEN newer THEN e_status ELSE status END AS status,
       CASE WHEN newer THEN e_assignee_id ELSE assignee_id END AS assignee_id,
       CASE WHEN newer THEN e_channel ELSE channel END AS channel
FROM merged WHERE NOT (newer AND op = 'delete')"""

SCORE_AFTER_UPSERT = dense_detail_sql(finished_sql(["assignee_id", "status"], f"({TICKET_UPSERT})"))


def _weekly(count: int = 8, step: int = 7) -> str:
    parts = []
    for j in range(count):
        a = AS_OF - dt.timedelta(days=step * j)
        parts.append(
            f"SELECT DATE '{a}' AS as_of, * FROM ({total_sql(dense_detail_sql(_STATUS, as_of=a))}) t{j}"
        )
    return "\nUNION ALL\n".join(parts)


WEEKLY_SCORE_HISTORY = _weekly()

SNAPSHOT_VALIDATE = r"""WITH p AS (
  SELECT source_file, _c0,
    CASE WHEN regexp_full_match(id, '[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(id, '^([0-9]+)', 1) AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(try_strptime(substr(created, 1, 10), '%Y-%m-%d') AS DATE) END AS created,
    CASE WHEN regexp_full_match(updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(try_strptime(substr(updated, 1, 10), '%Y-%m-%d') AS DATE) END AS updated,
    assignee_id IS NULL OR assignee_id = '' AS agent_blank,
    CASE WHEN regexp_full_match(assignee_id, '[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(assignee_id, '^([0-9]+)', 1) AS BIGINT) END AS agent,
    status, channel
  FROM ticket_snapshot
)
SELECT source_file, CAST(_c0 AS BIGINT) AS row_index, id, created, updated,
       CASE WHEN agent_blank THEN NULL ELSE agent END AS assignee_id, status, channel
FROM p
WHERE id IS NOT NULL AND created IS NOT NULL AND updated IS NOT NULL
  AND (agent_blank OR agent IS NOT NULL) AND TRY_CAST(_c0 AS BIGINT) IS NOT NULL"""

# ------------------------------------------------------------------ streams

_EVENT_TICKETS = """(SELECT ticket_id AS id, changed_at AS updated_at, status, assignee_id, channel
  FROM ticket_changes WHERE op <> 'delete')"""

STREAM_TICKET_UPSERT = """SELECT ticket_id AS id, created_at, changed_at AS updated_at, status, assignee_id, channel
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM ticket_changes) c
) WHERE rn = 1 AND op <> 'delete'"""

STREAM_FINISHED_COUNTS = f"""WITH e AS (
  SELECT assignee_id, status, channel, ticket_id,
         CAST(floor(date_diff('day', CAST(changed_at AS DATE), DATE '{AS_OF}') / 7) AS INTEGER) AS b
  FROM ticket_changes
  WHERE op <> 'delete' AND status IN ('closed', 'solved')
    AND assignee_id IS NOT NULL AND channel IS NOT NULL
)
SELECT assignee_id, status, channel,
       DATE '{AS_OF}' - CAST(7 * b + 6 AS INTEGER) AS window_start,
       DATE '{AS_OF}' - CAST(7 * b AS INTEGER) AS window_end,
       CAST(count(DISTINCT ticket_id) AS BIGINT) AS ticket_count
FROM e GROUP BY assignee_id, status, channel, b"""

STREAM_SCORE_BY_CHANNEL = sparse_detail_sql(
    finished_sql(["assignee_id", "status", "channel"], _EVENT_TICKETS)
)

STATUS_SCORE_SUMMARY = f"""SELECT status,
       CAST(count(*) FILTER (WHERE score_value = 0) AS BIGINT) AS under_loaded,
       CAST(count(*) FILTER (WHERE score_value = 1) AS BIGINT) AS normal,
       CAST(count(*) FILTER (WHERE score_value = 2) AS BIGINT) AS over_loaded,
       avg(count_last_period) AS mean_current_count
FROM ({SCORE_BY_STATUS}) d GROUP BY status"""

OPEN_BACKLOG_BY_AGENT = f"""WITH v AS (
  SELECT id, created_at, updated_at, status, assignee_id FROM tickets
  WHERE updated_at < TIMESTAMP '{AS_OF + dt.timedelta(days=1)} 00:00:00'
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_latest_order(["created_at", "status", "assignee_id"])}) AS rn
    FROM v
  ) WHERE rn = 1
)
SELECT assignee_id, CAST(count(*) AS BIGINT) AS backlog_tickets,
       min(CAST(created_at AS DATE)) AS oldest_created
FROM latest
WHERE status IN ('new', 'open', 'pending', 'hold') AND assignee_id IS NOT NULL
GROUP BY assignee_id"""

# ------------------------------------------------------------- publishing

PUBLISHED_STATUS_SCORES = f"""SELECT assignee_id, status, count_last_period, count_mean_calc_period,
       count_sem_calc_period, CAST(score_value AS BIGINT) AS score_value, 'deskload' AS developer
FROM ({SCORE_BY_STATUS}) d"""

PUBLISHED_CHANNEL_SCORES = f"""SELECT assignee_id, status, channel, count_last_period, count_mean_calc_period,
       count_sem_calc_period, CAST(score_value AS BIGINT) AS score_value, 'deskload' AS developer
FROM ({SCORE_BY_CHANNEL}) d"""

AGENT_DRILLDOWN = f"""WITH {_DENSE_STATS},
busiest AS (
  SELECT assignee_id FROM fin WHERE assignee_id IS NOT NULL
  GROUP BY assignee_id ORDER BY count(*) DESC, assignee_id ASC LIMIT 1
)
SELECT cnt.assignee_id, cnt.status, cnt.i AS interval_index, iv.lo_day AS interval_start,
       iv.hi_day AS interval_end, CAST(cnt.n AS BIGINT) AS ticket_count
FROM cnt JOIN iv USING (i) JOIN busiest USING (assignee_id)
WHERE cnt.status = 'closed'"""

WEEKLY_SCORE_CHANGES = f"""SELECT as_of, assignee_id, score_value,
       lag(score_value) OVER (PARTITION BY assignee_id ORDER BY as_of) AS previous_score,
       score_value - lag(score_value) OVER (PARTITION BY assignee_id ORDER BY as_of) AS change
FROM ({WEEKLY_SCORE_HISTORY}) w"""

# ------------------------------------------------- history, weeks, back-test

WEEKLY_ANCHORS = [AS_OF - dt.timedelta(days=7 * j) for j in reversed(range(8))]

PUBLISHED_WEEKS = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS as_of, assignee_id, status, count_last_period, count_mean_calc_period,
       count_sem_calc_period, CAST(score_value AS BIGINT) AS score_value, 'deskload' AS developer
FROM ({dense_detail_sql(finished_sql(
    ["assignee_id", "status"], f"(SELECT * FROM tickets WHERE CAST(updated_at AS DATE) <= DATE '{a}')"
), as_of=a)}) d"""
    for a in WEEKLY_ANCHORS
)


def _backtest_part(scorer: str, method: str, robust: bool, alpha: float | None) -> str:
    cases = []
    for a in WEEKLY_ANCHORS:
        if scorer == "dense":
            lo, hi = dense_band_sql(PERIOD // INTERVAL, robust, alpha)
            centre, stats = "median" if robust else "mean", dense_stats_sql(_STATUS, as_of=a)
            source, past = "dstats", "list_sum(history) > 0"
        else:
            lo, hi, join = sparse_band_sql(alpha)
            centre, stats = "centre", sparse_stats_sql(_CHANNEL, robust, as_of=a)
            source, past = f"sstats {join}", "history_size > 0"
        cases.append(
            f"SELECT * FROM (WITH {stats} SELECT c, {centre} AS centre, {lo} AS lo, {hi} AS hi FROM {source} WHERE {past})"
        )
    return f"""SELECT '{scorer}' AS scorer, '{method}' AS method, CAST(count(*) AS BIGINT) AS tested,
       avg(CASE WHEN c BETWEEN lo AND hi THEN 1.0 ELSE 0.0 END) AS inside_share,
       avg(abs(c - centre)) AS mean_abs_error
FROM ({" UNION ALL ".join(cases)})"""


METHOD_BACKTEST = "\nUNION ALL\n".join(
    _backtest_part(scorer, method, robust, alpha)
    for scorer in ("dense", "sparse")
    for method, robust, alpha in (
        ("mean_sem", False, None), ("median_sem", True, None), ("mean_t", False, ALPHA), ("median_t", True, ALPHA)
    )
)

_STATES = """states AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, since
      ORDER BY loaded DESC, change_id DESC, status DESC NULLS LAST, assignee_id DESC NULLS LAST, channel DESC NULLS LAST
    ) AS rn
    FROM (
      SELECT id, updated_at AS since, 1 AS loaded, 0 AS change_id, status, assignee_id, channel, false AS gone FROM tickets
      UNION ALL
      SELECT ticket_id, changed_at, 0, change_id, status, assignee_id, channel, op = 'delete' FROM ticket_changes
    )
  ) WHERE rn = 1
)"""

TICKET_STATE_HISTORY = f"""WITH {_STATES},
compared AS (
  SELECT *, row_number() OVER w = 1 OR gone <> lag(gone) OVER w
    OR (NOT gone AND (status IS DISTINCT FROM lag(status) OVER w
      OR assignee_id IS DISTINCT FROM lag(assignee_id) OVER w OR channel IS DISTINCT FROM lag(channel) OVER w)) AS starts
  FROM states WINDOW w AS (PARTITION BY id ORDER BY since)
),
periods AS (
  SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since) AS valid_to FROM compared WHERE starts
)
SELECT id, status, assignee_id, channel, since AS valid_from, valid_to FROM periods WHERE NOT gone"""


def _open_work() -> str:
    n = PERIOD // INTERVAL
    return f"""WITH periods AS ({TICKET_STATE_HISTORY}),
days AS (SELECT i, DATE '{AS_OF}' + 1 - CAST(({n - 1} - i) * {INTERVAL} AS INTEGER) AS midnight FROM range({n}) r(i)),
held AS (
  SELECT assignee_id, i, count(*) AS n FROM periods JOIN days
    ON valid_from < midnight AND (valid_to IS NULL OR valid_to >= midnight)
  WHERE status IN ('new', 'open', 'pending', 'hold') AND assignee_id IS NOT NULL GROUP BY ALL
),
cnt AS (
  SELECT a.assignee_id, d.i, coalesce(h.n, 0) AS n
  FROM (SELECT DISTINCT assignee_id FROM held) a CROSS JOIN days d LEFT JOIN held h ON h.assignee_id = a.assignee_id AND h.i = d.i
),
ser AS (
  SELECT assignee_id, max(n) FILTER (WHERE i = {n - 1}) AS c, list(n ORDER BY i) FILTER (WHERE i < {n - 1}) AS history
  FROM cnt GROUP BY assignee_id
),
{dense_spread_sql(n)},
banded AS (SELECT *, {_lo} AS lo, {_hi} AS hi FROM dstats)
SELECT assignee_id, CAST(c AS BIGINT) AS count_last_period, mean_rounded AS count_mean_calc_period,
       sem AS count_sem_calc_period, CAST({CLASSIFY} AS INTEGER) AS score_value
FROM banded"""


SCORE_OPEN_WORK = _open_work()

MISSED_FINISHED_WORK = f"""WITH meant AS (
  SELECT assignee_id, id, status IN ('closed', 'solved') AS exact, channel IS NOT NULL AS has_channel
  FROM tickets
  WHERE CAST(updated_at AS DATE) BETWEEN DATE '{AS_OF - dt.timedelta(days=PERIOD - 1)}' AND DATE '{AS_OF}'
    AND lower(trim(status, ' ' || chr(9) || chr(10) || chr(13))) IN ('closed', 'solved')
)
SELECT assignee_id, CAST(count(*) AS BIGINT) AS finished_tickets,
       CAST(count(*) FILTER (WHERE NOT exact) AS BIGINT) AS misspelt_only,
       CAST(count(*) FILTER (WHERE exact AND NOT seen) AS BIGINT) AS no_channel_only
FROM (SELECT assignee_id, id, bool_or(exact) AS exact, bool_or(exact AND has_channel) AS seen FROM meant GROUP BY ALL)
GROUP BY assignee_id"""

_OPEN = "status IN ('new', 'open', 'pending', 'hold')"

PEAK_OPEN_WORK = f"""WITH periods AS ({TICKET_STATE_HISTORY}),
held AS (
  SELECT assignee_id, valid_from, coalesce(valid_to, TIMESTAMP '9999-01-01') AS valid_to
  FROM periods WHERE {_OPEN} AND assignee_id IS NOT NULL
),
weeks AS (
  SELECT DATE '{AS_OF}' - CAST((i + 1) * {INTERVAL} - 1 AS INTEGER) AS first_day, first_day + {INTERVAL - 1} AS last_day
  FROM range({PERIOD // INTERVAL}) r(i)
),
instants AS (
  SELECT DISTINCT assignee_id, first_day, last_day, greatest(valid_from, CAST(first_day AS TIMESTAMP)) AS t
  FROM held JOIN weeks ON valid_from < last_day + 1 AND valid_to > first_day
),
counted AS (
  SELECT i.assignee_id, first_day, last_day, t, count(*) AS n
  FROM instants i JOIN held h ON h.assignee_id = i.assignee_id AND h.valid_from <= t AND h.valid_to > t
  GROUP BY ALL
)
SELECT assignee_id, first_day AS interval_start, last_day AS interval_end,
       max(n) AS peak_open, arg_min(t, (-n, t)) AS peak_at
FROM counted GROUP BY ALL"""


def _totals_at(day: str) -> str:
    """Per-agent totals at the anchor days of the table ``anchors``, by range joins."""
    n = PERIOD // INTERVAL
    return f"""fin AS ({finished_sql(["assignee_id", "status"])}),
grid AS (
  SELECT * FROM (SELECT DISTINCT assignee_id FROM fin WHERE assignee_id IS NOT NULL), (SELECT DISTINCT status FROM fin),
    anchors, range({n}) r(i)
),
dated AS (
  SELECT *, {day} - {PERIOD} + CAST(i * {INTERVAL} AS INTEGER) AS lo_day, lo_day + {INTERVAL} AS hi_day FROM grid
),
cnt AS (
  SELECT g.assignee_id, g.status, {day}, i, count(DISTINCT id) AS n
  FROM dated g LEFT JOIN fin f
    ON f.assignee_id = g.assignee_id AND f.status = g.status AND updated BETWEEN lo_day AND hi_day
  GROUP BY ALL
),
ser AS (
  SELECT assignee_id, status, {day}, max(n) FILTER (WHERE i = {n - 1}) AS c,
         list(n ORDER BY i) FILTER (WHERE i < {n - 1}) AS history
  FROM cnt GROUP BY ALL
),
{dense_spread_sql(n)},
banded AS (SELECT *, {_lo} AS lo, {_hi} AS hi FROM dstats),
totals AS (SELECT assignee_id, {day}, avg({CLASSIFY}) AS score_value FROM banded GROUP BY ALL)"""


LOAD_AT_HANDOVER = f"""WITH periods AS ({TICKET_STATE_HISTORY}),
before AS (SELECT *, lag(assignee_id) OVER (PARTITION BY id ORDER BY valid_from) AS giver FROM periods),
handed AS (
  SELECT id, valid_from AS handed_at, giver, assignee_id AS taker,
         DATE '{AS_OF}' + CAST(floor((date_diff('day', DATE '{AS_OF}', CAST(valid_from AS DATE)) - 1) / {float(INTERVAL)}) * {INTERVAL} AS INTEGER) AS as_of
  FROM before WHERE {_OPEN} AND giver <> assignee_id
),
anchors AS (SELECT DISTINCT as_of FROM handed),
{_totals_at("as_of")}
SELECT id, handed_at, giver AS from_agent, taker AS to_agent, h.as_of, a.score_value AS from_score, b.score_value AS to_score
FROM handed h LEFT JOIN totals a ON a.as_of = h.as_of AND a.assignee_id = giver
LEFT JOIN totals b ON b.as_of = h.as_of AND b.assignee_id = taker"""

TIME_TO_FINISH = f"""WITH periods AS (SELECT * FROM ({TICKET_STATE_HISTORY}) WHERE CAST(valid_from AS DATE) <= DATE '{AS_OF}'),
created AS (
  SELECT id, CAST(min(created_at) AS DATE) AS created
  FROM (SELECT id, created_at FROM tickets UNION ALL SELECT ticket_id, created_at FROM ticket_changes) GROUP BY id
),
done AS (
  SELECT id, channel, CAST(valid_from AS DATE) AS ended, 1 AS finished FROM periods
  WHERE status IN ('closed', 'solved') QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from) = 1
),
held AS (
  SELECT id, channel, least(coalesce(CAST(valid_to AS DATE), DATE '{AS_OF}'), DATE '{AS_OF}') AS ended, 0 AS finished
  FROM periods WHERE {_OPEN} AND id NOT IN (SELECT id FROM done)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from DESC) = 1
),
lasted AS (
  SELECT channel, greatest(ended - created, 0) AS days, finished
  FROM (SELECT * FROM done UNION ALL SELECT * FROM held) JOIN created USING (id) WHERE created IS NOT NULL
),
risk AS (
  SELECT f.channel, f.days, count(*) AS at_risk, count(*) FILTER (WHERE l.days = f.days AND finished = 1) AS finished
  FROM (SELECT DISTINCT channel, days FROM lasted WHERE finished = 1) f
  JOIN lasted l ON l.channel IS NOT DISTINCT FROM f.channel AND l.days >= f.days GROUP BY ALL
)
SELECT channel, CAST(days AS INTEGER) AS days, at_risk, finished,
       product(1 - finished / at_risk) OVER (PARTITION BY channel ORDER BY days) AS open_share
FROM risk"""

REOPENED_TICKETS = f"""WITH known AS (
  SELECT *, {_OPEN} AS unfinished FROM ({TICKET_STATE_HISTORY}) WHERE {_OPEN} OR status IN ('closed', 'solved')
),
marked AS (
  SELECT *, lag(unfinished) OVER w AS was_unfinished FROM known WINDOW w AS (PARTITION BY id ORDER BY valid_from)
),
reopened AS (SELECT * FROM marked WHERE unfinished AND NOT was_unfinished),
first_done AS (SELECT * FROM marked WHERE NOT unfinished AND was_unfinished IS DISTINCT FROM false)
SELECT r.id, r.valid_from AS reopened_at, f.valid_from AS finished_at, f.assignee_id AS finished_by,
       n.valid_from AS refinished_at, n.assignee_id AS refinished_by
FROM reopened r
ASOF JOIN first_done f ON f.id = r.id AND f.valid_from < r.valid_from
ASOF LEFT JOIN first_done n ON n.id = r.id AND n.valid_from > r.valid_from"""


def _scores_of_events(anchor: dt.date, arrived: str = "") -> str:
    events = f"""(SELECT ticket_id AS id, changed_at AS updated_at, status, assignee_id FROM ticket_changes
  WHERE op <> 'delete' AND CAST(changed_at AS DATE) <= DATE '{anchor}'{arrived})"""
    return dense_detail_sql(finished_sql(["assignee_id", "status"], events), as_of=anchor)


RESTATE_WEEKLY_SCORES = "\nUNION ALL\n".join(
    f"""SELECT DATE '{a}' AS as_of, l.*, f.count_last_period AS first_count, f.score_value AS first_score
FROM ({_scores_of_events(a)}) l
LEFT JOIN ({_scores_of_events(a, f" AND CAST(received_at AS DATE) <= DATE '{a}'")}) f USING (assignee_id, status)"""
    for a in WEEKLY_ANCHORS
)

# Statements by job name.
BY_QUERY = {
    "score_by_status": SCORE_BY_STATUS,
    "score_by_status_robust": SCORE_BY_STATUS_ROBUST,
    "score_by_status_student": SCORE_BY_STATUS_STUDENT,
    "score_by_status_robust_student": SCORE_BY_STATUS_ROBUST_STUDENT,
    "score_by_status_total": SCORE_BY_STATUS_TOTAL,
    "compare_methods_by_status": COMPARE_METHODS_BY_STATUS,
    "score_by_channel": SCORE_BY_CHANNEL,
    "score_by_channel_robust": SCORE_BY_CHANNEL_ROBUST,
    "score_by_channel_student": SCORE_BY_CHANNEL_STUDENT,
    "score_by_channel_robust_student": SCORE_BY_CHANNEL_ROBUST_STUDENT,
    "score_by_channel_total": SCORE_BY_CHANNEL_TOTAL,
    "compare_methods_by_channel": COMPARE_METHODS_BY_CHANNEL,
    "score_by_status_channel_dense": SCORE_BY_STATUS_CHANNEL_DENSE,
    "score_projects_by_status": SCORE_PROJECTS_BY_STATUS,
    "compare_scorers_by_channel": COMPARE_SCORERS_BY_CHANNEL,
    "key_grid": KEY_GRID,
    "dense_counts": DENSE_COUNTS,
    "count_series_dense": COUNT_SERIES_DENSE,
    "history_stats_dense": HISTORY_STATS_DENSE,
    "bands_dense": BANDS_DENSE,
    "sparse_counts": SPARSE_COUNTS,
    "count_series_sparse": COUNT_SERIES_SPARSE,
    "history_stats_sparse": HISTORY_STATS_SPARSE,
    "bands_sparse": BANDS_SPARSE,
    "over_loaded_groups": OVER_LOADED_GROUPS,
    "method_disagreement": METHOD_DISAGREEMENT,
    "idle_agents": IDLE_AGENTS,
    "score_distribution": SCORE_DISTRIBUTION,
    "ticket_extract": TICKET_EXTRACT,
    "ticket_extract_channel": TICKET_EXTRACT_CHANNEL,
    "ticket_extract_ordered": TICKET_EXTRACT_CHANNEL,
    "snapshot_round_trip": TICKET_EXTRACT_CHANNEL,
    "snapshot_or_extract": TICKET_EXTRACT,
    "settings_validate": SETTINGS_VALIDATE,
    "ticket_changes_dedup": TICKET_CHANGES_DEDUP,
    "ticket_latest_version": TICKET_LATEST_VERSION,
    "ticket_upsert": TICKET_UPSERT,
    "score_after_upsert": SCORE_AFTER_UPSERT,
    "weekly_score_history": WEEKLY_SCORE_HISTORY,
    "snapshot_validate": SNAPSHOT_VALIDATE,
    "snapshot_scoring_run": SCORE_BY_STATUS,
    "stream_ticket_upsert": STREAM_TICKET_UPSERT,
    "stream_finished_counts": STREAM_FINISHED_COUNTS,
    "stream_score_by_channel": STREAM_SCORE_BY_CHANNEL,
    "stream_snapshot_validate": SNAPSHOT_VALIDATE,
    "status_score_summary": STATUS_SCORE_SUMMARY,
    "open_backlog_by_agent": OPEN_BACKLOG_BY_AGENT,
    "append_results": PUBLISHED_STATUS_SCORES,
    "publish_status_scores": PUBLISHED_STATUS_SCORES,
    "publish_channel_scores": PUBLISHED_CHANNEL_SCORES,
    "agent_drilldown": AGENT_DRILLDOWN,
    "weekly_score_changes": WEEKLY_SCORE_CHANGES,
    "publish_missing_weeks": PUBLISHED_WEEKS,
    "method_backtest": METHOD_BACKTEST,
    "ticket_state_history": TICKET_STATE_HISTORY,
    "score_open_work": SCORE_OPEN_WORK,
    "missed_finished_work": MISSED_FINISHED_WORK,
    "peak_open_work": PEAK_OPEN_WORK,
    "load_at_handover": LOAD_AT_HANDOVER,
    "time_to_finish": TIME_TO_FINISH,
    "reopened_tickets": REOPENED_TICKETS,
    "restate_weekly_scores": RESTATE_WEEKLY_SCORES,
}
