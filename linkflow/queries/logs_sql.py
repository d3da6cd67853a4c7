"""DuckDB reference SQL for the queries in :mod:`linkflow.queries.logs`."""

from linkflow.queries.inputs_sql import (
    ACCESS_ENTRIES,
    DECODED_EVENTS,
    DENIAL_PAIRS,
    QUINTILE_FRACTIONS,
    json_object_or_null,
    json_field,
    parse_iso_timestamp,
)

_AUDIT_KEYS = ("country", "file", "path", "remote_addr", "event_ts", "logged_at")
_EVENT_TYPES = (
    "ok",
    "not_found",
    "bad_request",
    "forbidden_country",
    "not_implemented",
)

_AUDIT_RECORDS = f"""
records AS MATERIALIZED (
    SELECT line_no, {", ".join(f"{json_field(key)} AS {key}" for key in _AUDIT_KEYS)}
    FROM (SELECT line_no, {json_object_or_null("log_line")} AS doc FROM audit_lines) WHERE doc IS NOT NULL
)"""

ACCESS_LOG_INGEST = f"""
WITH {ACCESS_ENTRIES} FROM (SELECT entry_id, problem FROM entries) LEFT JOIN records USING (entry_id)
"""

TRAFFIC_ROLLUP = f"""
WITH {ACCESS_ENTRIES},
stamped AS (SELECT *, strftime(ts, '%Y-%m-%d') AS day, strftime(ts, '%Y-%m-%dT%H') AS hour FROM records)
SELECT CASE WHEN hour IS NOT NULL THEN 'hour' WHEN day IS NOT NULL THEN 'day' ELSE 'all' END AS level,
       coalesce(hour, day, 'all') AS period, count(*) AS requests,
       {", ".join(f"count(*) FILTER (event_type = '{name}') AS {name}" for name in _EVENT_TYPES)},
       coalesce(sum(size), 0)::BIGINT AS bytes_served
FROM stamped GROUP BY ROLLUP (day, hour)
"""

TOP_FILES_DAILY = f"""
WITH {ACCESS_ENTRIES},
counted AS (
    SELECT ts::DATE AS day, file, count(*) AS hits, sum(size)::BIGINT AS bytes_served
    FROM records WHERE event_type = 'ok' AND file IS NOT NULL GROUP BY ALL
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY hits DESC, file))::INT AS place, file, hits, bytes_served,
       hits / sum(hits) OVER (PARTITION BY day) AS share
FROM counted QUALIFY place <= 10
"""

DECODE_EVENTS = f"""
WITH {DECODED_EVENTS} SELECT message_id, valid, country, file, path, remote_addr, event_ts FROM decoded
"""

AUDIT_LOG_APPEND = f"""
WITH {DECODED_EVENTS}
SELECT line_no, log_line AS old_line FROM audit_lines
UNION ALL BY NAME
SELECT {", ".join(_AUDIT_KEYS)} FROM decoded WHERE valid
"""

AUDIT_LOG_COMPACT = f"""
WITH {_AUDIT_RECORDS}
SELECT *, count(*) OVER event AS copies FROM records
WINDOW event AS (PARTITION BY country, file, path, remote_addr, event_ts)
QUALIFY line_no = min(line_no) OVER event
"""

AUDIT_LAG_DAILY = f"""
WITH {_AUDIT_RECORDS},
lags AS (
    SELECT {parse_iso_timestamp("logged_at")} AS logged, epoch_us(logged) - epoch_us({parse_iso_timestamp("event_ts")}) AS lag_us
    FROM records
)
SELECT logged::DATE AS day, count(*) AS records, min(lag_us) AS min_us, max(lag_us) AS max_us, avg(lag_us) AS avg_us,
       median(lag_us) AS median_us, quantile_cont(lag_us, {QUINTILE_FRACTIONS}) AS quintiles_us
FROM lags WHERE lag_us IS NOT NULL GROUP BY day
"""

DENIAL_DELIVERY_CHECK = f"""
WITH {DENIAL_PAIRS}
FROM (
    SELECT 'log' AS side, entry_id AS id, count(wait_us) AS matches
    FROM denials LEFT JOIN pairs USING (entry_id) GROUP BY entry_id
    UNION ALL
    SELECT 'topic', message_id, count(wait_us) FROM published LEFT JOIN pairs USING (message_id) GROUP BY message_id
)
WHERE matches <> 1
"""
