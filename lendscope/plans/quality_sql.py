"""DuckDB statements for the input quality jobs."""

from ..sources.schemas import INPUTS, PROMISES

INGEST_PAGE_EVENTS_SQL = """
SELECT DISTINCT event_id, usr.user_id AS user_id, site, day, ts, received_ts, path, payload
FROM page_events
WHERE usr IS NOT NULL AND usr.user_id IS NOT NULL AND site IN ('BR','MX','AR','CL','CO')
  AND (payload IS NULL OR (json_valid(payload) AND json_type(payload) = 'OBJECT'))
"""

EVENT_LATENESS_DAILY_SQL = """
WITH e AS (SELECT DISTINCT event_id, site, day, ts, received_ts FROM page_events)
SELECT site, day, count(*) AS events,
       count(*) FILTER (WHERE received_ts > ts + INTERVAL 24 HOUR) AS late_events,
       max(epoch_us(received_ts) - epoch_us(ts)) / 3600000000.0 AS max_delay_hours
FROM e GROUP BY site, day
"""

RENEWAL_CHAINS_SQL = """
WITH RECURSIVE nxt AS (
  SELECT c.credit_id, CASE WHEN p.credit_id IS NOT NULL THEN c.renewed_credit_id END AS parent
  FROM credits c LEFT JOIN (SELECT DISTINCT credit_id FROM credits) p ON p.credit_id = c.renewed_credit_id
),
walk(start, cur, depth, seen) AS (
  SELECT credit_id, credit_id, 0, [credit_id] FROM nxt
  UNION ALL
  SELECT w.start, n.parent, w.depth + 1, list_append(w.seen, n.parent)
  FROM walk w JOIN nxt n ON n.credit_id = w.cur
  WHERE n.parent IS NOT NULL AND NOT list_contains(w.seen, n.parent)
),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start)
SELECT l.start AS credit_id,
       CASE WHEN n.parent IS NULL THEN l.cur END AS root_credit_id,
       CAST(CASE WHEN n.parent IS NULL THEN l.depth END AS INTEGER) AS depth
FROM last l JOIN nxt n ON n.credit_id = l.cur
"""


def _promise_sql(tbl: str, promise: dict) -> list[str]:
    parts = []
    for c in promise.get("filled", []):
        parts.append(f"SELECT '{tbl}' AS tbl, 'filled:{c}' AS promise, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {tbl}")
    first = INPUTS[tbl].names[0]
    cols = ", ".join(INPUTS[tbl].names)
    if promise.get("unique"):
        parts.append(
            f"SELECT '{tbl}', 'unique', coalesce(sum(n), 0) FROM (SELECT {first}, count(*) AS n FROM {tbl} "
            f"WHERE {first} IS NOT NULL GROUP BY {first} HAVING count(*) > 1) d"
        )
    if promise.get("once"):
        parts.append(f"SELECT '{tbl}', 'once', (SELECT count(*) FROM {tbl}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {tbl}) d)")
    alike = promise.get("alike", [])
    if alike:
        keys, known = ", ".join(alike), " AND ".join(f"{c} IS NOT NULL" for c in alike)
        parts.append(
            f"SELECT '{tbl}', 'alike', coalesce(sum(n), 0) FROM (SELECT {keys}, count(*) AS n, "
            f"count(DISTINCT ({cols})) AS v FROM {tbl} WHERE {known} GROUP BY {keys} HAVING v > 1) d"
        )
    return parts


INPUT_PROMISE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT tbl, promise, CAST(violations AS BIGINT) AS violations FROM ({q}) x"
    if i == 0 else f"SELECT * FROM ({q}) x{i}"
    for i, q in enumerate(p for tbl, prom in PROMISES.items() for p in _promise_sql(tbl, prom))
)

_VOLUMES = " UNION ALL ".join(
    f"SELECT '{table}' AS tbl, site, CAST({day} AS DATE) AS day, {count} AS n FROM {table} GROUP BY ALL"
    for table, day, count in [
        ("page_events", "day", "count(DISTINCT event_id)"), ("card_clicks", "day", "count(*)"), ("nav_steps", "day", "count(*)"),
        ("proposals", "created", "count(*)"), ("credits", "created", "count(*)"), ("card_purchases", "op_ts", "count(*)"), ("fx_rates", "day", "count(*)"),
    ]
)
_VOLUME = "coalesce((SELECT n FROM v WHERE v.tbl = g.tbl AND v.site = g.site AND v.day = g.day - {}), 0)"

INPUT_VOLUME_CHECK_SQL = f"""
WITH v AS MATERIALIZED ({_VOLUMES}),
g AS (
  SELECT tbl, site, CAST(day AS DATE) AS day
  FROM (SELECT unnest(['page_events', 'card_clicks', 'nav_steps', 'proposals', 'credits', 'card_purchases', 'fx_rates']) AS tbl),
       (SELECT unnest(['AR', 'BR', 'CL', 'MX']) AS site), (SELECT unnest(range(DATE '2026-01-21', DATE '2026-04-26', INTERVAL 1 DAY)) AS day)
), r AS (
  SELECT tbl, site, day, {_VOLUME.format(0)} AS rows, list_median([{", ".join(_VOLUME.format(7 * w) for w in (1, 2, 3, 4))}]) AS usual FROM g
)
SELECT tbl, site, day, rows, CAST(usual AS DOUBLE) AS usual, rows < usual / 2 AS low FROM r
"""
