"""DuckDB reference SQL for the final output of the queries in :mod:`linkflow.queries.streams`."""

from linkflow.queries.inputs_sql import (
    CLASSIFIED,
    DECODED_EVENTS,
    DENIAL_PAIRS,
    MERGED_OBJECTS,
    RESOLVED,
    RESPONSES,
    RESPONSES_AS_OF,
    decoded,
    format_iso_timestamp,
    json_object_or_null,
    sessions,
    site,
    to_utc,
)

SERVE_REQUESTS_STREAM = f"WITH {RESPONSES} SELECT request_id, ts, event_type, status, body_bytes FROM responses"

SERVE_LIVE_STREAM = f"""
WITH {RESPONSES_AS_OF} SELECT request_id, ts, event_type, status, body_bytes, body_md5, change_id FROM responses
"""

PUBLISH_DENIED_EVENTS = f"""
WITH {RESOLVED}
SELECT 'forbidden_country' AS reason, country, file, url_path AS path, client_ip AS remote_addr,
       {format_iso_timestamp("ts")} AS ts, 6 AS key_count
FROM resolved WHERE denied
"""

AUDIT_DENIED_STREAM = f"""
WITH {DECODED_EVENTS}
SELECT 'service2' AS service, 'forbidden_country' AS event_type, country, file, path, remote_addr, event_ts, logged_at
FROM decoded WHERE valid
"""

DENY_AND_AUDIT_STREAM = f"""
WITH {RESOLVED}
SELECT 'service2' AS service, 'forbidden_country' AS event_type, country, file, url_path AS path,
       client_ip AS remote_addr, {format_iso_timestamp("ts")} AS event_ts
FROM resolved WHERE denied
"""

ALERT_LINES = f"""
WITH {DECODED_EVENTS}
SELECT message_id,
       '[SERVICE2] forbidden request blocked: country=' || coalesce(country, 'None')
       || ' file=' || coalesce(file, 'None') || ' path=' || coalesce(path, 'None')
       || ' remote=' || coalesce(remote_addr, 'None') || ' event_ts=' || coalesce(event_ts, 'None') AS line
FROM decoded WHERE valid
"""

# DuckDB accepts NaN and Infinity as JSON numbers, but the JSON standard does not.
REJECT_REASONS_STREAM = rf"""
SELECT message_id, {to_utc("published_at")} AS published_at,
       CASE WHEN regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
            WHEN json_valid(text) AND NOT regexp_matches(text, '(?i)^\s*-?(nan|inf)') THEN 'not_object'
            ELSE 'not_json' END AS problem,
       count(*) AS deliveries, octet_length(payload) AS payload_bytes, md5(payload) AS payload_md5
FROM (SELECT *, {decoded("payload")} AS text FROM topic_messages)
WHERE {json_object_or_null("text")} IS NULL GROUP BY ALL
"""

DEDUP_EVENTS_STREAM = f"""
WITH {DECODED_EVENTS}
SELECT DISTINCT message_id, published_at, country, file, path, remote_addr, event_ts FROM decoded WHERE valid
"""

DENIAL_BURSTS_STREAM = f"""
WITH {DECODED_EVENTS}
SELECT remote_addr, time_bucket(INTERVAL 10 MINUTE, published_at) AS window_start,
       count(DISTINCT message_id) AS denials, min(published_at) AS first_at, max(published_at) AS last_at
FROM decoded WHERE remote_addr <> '' GROUP BY 1, 2 HAVING denials >= 5
"""

DENIAL_MATCH_STREAM = f"WITH {DENIAL_PAIRS} FROM pairs"

OUTCOME_WINDOWS_STREAM = f"""
WITH {CLASSIFIED}
SELECT time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(earlier) AS window_start, event_type, count(*) AS requests,
       sum(if(status = 200, size_bytes, 0))::BIGINT AS bytes_served
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM classified) GROUP BY 1, 2
"""

OBJECT_COUNTERS_STREAM = f"""
WITH {CLASSIFIED}
SELECT object_name, count(ts) AS hits, coalesce(sum(size_bytes), 0)::BIGINT AS bytes_served, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM site_objects LEFT JOIN (FROM classified WHERE status = 200) USING (object_name) GROUP BY object_name
"""

CLIENT_SESSIONS_STREAM = f"""
WITH {RESOLVED}, {sessions("resolved")}
SELECT client_ip, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests
FROM visits GROUP BY client_ip, session
"""

LINK_TABLE_UPKEEP_STREAM = f"""
WITH {MERGED_OBJECTS}, {site("merged")}
SELECT src, (row_number() OVER (PARTITION BY src ORDER BY pos) - 1)::INT AS pos, dst FROM links
"""
