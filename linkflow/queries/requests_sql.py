"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`linkflow.queries.requests`."""

from linkflow.queries.inputs_sql import (
    CLASSIFIED,
    CLASSIFIED_AS_OF,
    LISTED_COUNTRIES,
    RESOLVED,
    RESPONSES,
    SITE,
    format_iso_timestamp,
    sessions,
)

FILE_TRANSITIONS = f"""{CLASSIFIED},
moves AS (
    SELECT lag(file) OVER visit AS from_file, file AS to_file, ts
    FROM classified WHERE event_type = 'ok' AND client_ip <> ''
    WINDOW visit AS (PARTITION BY client_ip ORDER BY ts, request_id)
    QUALIFY from_file <> to_file AND ts - lag(ts) OVER visit <= INTERVAL 30 MINUTE
)"""

RESOLVE_REQUEST_FIELDS = f"""
WITH {RESOLVED} SELECT request_id, method, country, file, object_name, client_ip FROM resolved
"""

SCREEN_REQUESTS = (
    f"WITH {RESOLVED} SELECT request_id, unsupported, listed, denied FROM resolved"
)

CLASSIFY_REQUESTS = f"""
WITH {CLASSIFIED} SELECT request_id, event_type, status, size_bytes IS NOT NULL AS found, size_bytes FROM classified
"""

SERVE_REQUESTS = f"""
WITH {RESPONSES}
SELECT request_id, event_type, status, if(status = 200, 'text/html', 'text/plain') || '; charset=utf-8' AS content_type,
       body_bytes, body_md5
FROM responses
"""

WRITE_ACCESS_LOG = f"""
WITH {CLASSIFIED}
SELECT event_type, {format_iso_timestamp("ts")} AS ts, if(unsupported, method, NULL) AS method,
       if(unsupported, url_path, NULL) AS path, if(denied, country, NULL) AS country,
       if(denied OR status IN (200, 404), file, NULL) AS file, if(denied, client_ip, NULL) AS remote_addr,
       if(event_type = 'bad_request', 'missing_file_param', NULL) AS reason,
       if(status IN (200, 404), object_name, NULL) AS object, if(status = 200, size_bytes, NULL) AS size,
       CASE WHEN denied OR status = 200 THEN 5 WHEN event_type = 'bad_request' THEN 3 ELSE 4 END AS key_count
FROM classified
"""

SERVE_AS_OF = f"""
WITH {CLASSIFIED_AS_OF}
SELECT request_id, event_type, if(event_type = 'ok', size_bytes, NULL) AS size_bytes, change_id FROM classified
"""

OBJECT_STORE_FETCH = f"""
WITH {CLASSIFIED}
SELECT DISTINCT object_name, status = 200 AS found, size_bytes, object_md5 AS body_md5
FROM classified WHERE status IN (200, 404)
"""

CACHE_SAVINGS = f"""
WITH RECURSIVE {CLASSIFIED_AS_OF},
asked AS MATERIALIZED (
    SELECT object_name, ts, object_md5, coalesce(size_bytes, 0) AS size_bytes,
           row_number() OVER (PARTITION BY object_name ORDER BY ts, request_id) AS turn
    FROM classified WHERE status IN (200, 404)
),
replay(lifetime_seconds, object_name, turn, hit, fetched_at, cached_md5) AS (
    SELECT seconds, object_name, turn, false, ts, object_md5
    FROM asked, unnest([60, 3600, 86400]) lifetimes(seconds) WHERE turn = 1
    UNION ALL
    SELECT lifetime_seconds, a.object_name, a.turn, ts < fetched_at + to_seconds(lifetime_seconds) AS is_hit,
           if(is_hit, fetched_at, ts), if(is_hit, cached_md5, object_md5)
    FROM replay r JOIN asked a ON a.object_name = r.object_name AND a.turn = r.turn + 1
)
SELECT lifetime_seconds, ts::DATE AS day, count(*) FILTER (NOT hit) AS fetches, count(*) FILTER (hit) AS hits,
       sum(if(hit, size_bytes, 0))::BIGINT AS bytes_saved,
       count(*) FILTER (cached_md5 IS DISTINCT FROM object_md5) AS stale_hits
FROM replay JOIN asked USING (object_name, turn) GROUP BY 1, 2
"""

MISSING_FILES = f"""
WITH {SITE}, {CLASSIFIED}
SELECT file, count(*) AS requests, count(DISTINCT nullif(client_ip, '')) AS clients, min(ts) AS first_ts,
       max(ts) AS last_ts, (SELECT count(DISTINCT src) FROM written WHERE dst || '.html' = file) AS linking_pages
FROM classified WHERE event_type = 'not_found' GROUP BY file
"""

CLIENT_SESSIONS = f"""
WITH {CLASSIFIED}, {sessions("classified")}
SELECT client_ip, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
       count(*) FILTER (status = 200) AS served, sum(if(status = 200, size_bytes, 0))::BIGINT AS bytes_served,
       first(file ORDER BY ts, request_id) AS entry_file, last(file ORDER BY ts, request_id) AS exit_file
FROM visits GROUP BY client_ip, session
"""

PAGE_TRANSITIONS = f"""
WITH {SITE}, {FILE_TRANSITIONS}
SELECT from_file, to_file, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_file) AS share,
       EXISTS (FROM links WHERE src || '.html' = from_file AND dst || '.html' = to_file) AS linked
FROM moves GROUP BY from_file, to_file
"""

DENIALS_BY_COUNTRY = f"""
WITH {RESOLVED},
denials AS (
    SELECT ts::DATE AS day, country, file, nullif(client_ip, '') AS client,
           min(ts::DATE) OVER (PARTITION BY client_ip) AS first_day,
           count(*) OVER (PARTITION BY ts::DATE, country, file) AS of_file
    FROM resolved WHERE denied
)
SELECT day, country, count(*) AS denials, count(DISTINCT client) AS clients,
       count(DISTINCT client) FILTER (day = first_day) AS new_clients,
       first(file ORDER BY of_file DESC, file) AS top_file
FROM denials GROUP BY day, country
"""

DENIAL_THEN_SUCCESS = f"""
WITH {CLASSIFIED}
SELECT s.request_id, s.client_ip, d.request_id AS denied_request_id, d.country AS denied_country,
       s.country AS served_country, epoch_us(s.ts) - epoch_us(d.ts) AS gap_us, s.file = d.file AS same_file
FROM classified s JOIN classified d
  ON s.client_ip = d.client_ip AND (d.ts, d.request_id) < (s.ts, s.request_id) AND d.ts >= s.ts - INTERVAL 10 MINUTE
WHERE s.event_type = 'ok' AND d.denied AND s.client_ip <> ''
QUALIFY row_number() OVER (PARTITION BY s.request_id ORDER BY d.ts DESC, d.request_id DESC) = 1
"""

DENYLIST_NEAR_MISSES = f"""
WITH {RESOLVED}
SELECT country, listed_name, count(*) AS requests, min(ts) AS first_ts, max(ts) AS last_ts
FROM resolved JOIN unnest({LISTED_COUNTRIES}) listed_names(listed_name)
  ON lower(regexp_replace(country, '[^A-Za-z]', '', 'g')) = lower(replace(listed_name, ' ', ''))
WHERE NOT unsupported AND NOT listed
GROUP BY country, listed_name
"""

CLIENT_RETENTION = f"""
WITH {CLASSIFIED},
visits AS (SELECT DISTINCT client_ip, ts::DATE AS day FROM classified WHERE status = 200 AND client_ip <> ''),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_day) AS cohort_size
    FROM (SELECT client_ip, min(day) AS cohort_day FROM visits GROUP BY 1)
)
SELECT cohort_day, (day - cohort_day)::INT AS days_since, cohort_size, count(*) AS active_clients,
       count(*) / cohort_size AS retention
FROM visits JOIN cohorts USING (client_ip) GROUP BY 1, 2, 3
"""
