"""DuckDB expressions and common table expressions (CTEs) used to build the SQL queries."""

from __future__ import annotations

QUINTILE_FRACTIONS = "[0, 0.2, 0.4, 0.6, 0.8, 1]::DOUBLE[]"
LISTED_COUNTRIES = "['Cuba', 'Iran', 'Iraq', 'Libya', 'Myanmar', 'North Korea', 'Sudan', 'Syria', 'Zimbabwe']"

# Regexes over hex-encoded UTF-8 that match a valid character or the longest prefix of a truncated one.
_UTF8_CONTINUATION = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION})"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F48.|F[123]{_UTF8_CONTINUATION})"
_UTF8_CHARACTER = f"(?:[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION}{_UTF8_CONTINUATION})"
_UTF8_INVALID_SEQUENCE = (
    f"{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION})?|{_UTF8_THREE_BYTE_PREFIX}|.."
)


def decoded(blob: str) -> str:
    """Return SQL that decodes UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    hex_chunks = f"regexp_extract_all(hex({blob}), '{_UTF8_CHARACTER}+|{_UTF8_INVALID_SEQUENCE}')"
    sanitized_chunks = f"list_transform({hex_chunks}, lambda p: if(regexp_full_match(p, '{_UTF8_CHARACTER}+'), p, 'EFBFBD'))"
    return f"coalesce(try(decode({blob})), decode(unhex(array_to_string({sanitized_chunks}, ''))))"


def strip_whitespace(text: str) -> str:
    whitespace_pattern = r"[\t-\r\x1c-\x1f\x85\pZ]"
    return f"regexp_replace(coalesce({text}, ''), '^{whitespace_pattern}+|{whitespace_pattern}+$', '', 'g')"


def to_utc(ts: str) -> str:
    """Return SQL that converts ``ts`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({ts}))"


def format_iso_timestamp(ts: str) -> str:
    return (
        f"replace(strftime({to_utc(ts)}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')"
    )


def parse_iso_timestamp(text: str) -> str:
    iso_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?\+00:00"
    is_valid = f"regexp_full_match({text}, '{iso_pattern}') AND NOT starts_with({text}, '0000')"
    return f"if({is_valid}, try_cast(replace({text}, '+00:00', '') AS TIMESTAMP), NULL)"


def json_object_or_null(text: str) -> str:
    """Return SQL that evaluates to ``text`` if it is a single JSON object, or NULL otherwise."""
    return f"if(try(json_type({text})) = 'OBJECT', {text}, NULL)"


def json_field(key: str, allowed_types: str | None = None) -> str:
    """Return SQL that extracts ``key`` as text from the JSON object in the ``doc`` column.

    Duplicate keys resolve to the last occurrence. If ``allowed_types`` is given, other JSON types yield NULL.
    """
    key_index = f"-list_position(list_reverse(json_keys(doc)), '{key}')"
    value = f"json_extract_string(doc, '$.*')[{key_index}]"
    return (
        value
        if allowed_types is None
        else f"if(json_type(doc, '$.*')[{key_index}] IN ({allowed_types}), {value}, NULL)"
    )


def round_to_nine_digits(score: str) -> str:
    return f"format('{{:.8e}}', {score})::DOUBLE"


def site(objects: str = "site_objects") -> str:
    """Return CTEs for HTML pages (``pages``), all extracted links (``written``) and links to existing pages (``links``)."""
    return rf"""
pages AS MATERIALIZED (
    SELECT try_cast(regexp_extract(object_name, '/(\d+)', 1) AS BIGINT) AS page_id, object_name, body,
           {decoded("body")} AS html
    FROM {objects}
    WHERE regexp_full_match(object_name, 'html-pages/(0|[1-9]\d{{0,17}})\.html')
),
written AS (
    SELECT page_id AS src, (place - 1)::INT AS pos, digits, try_cast(digits AS BIGINT) AS dst
    FROM pages, unnest(regexp_extract_all(html, '(?i)<a[ \t-\r]+href="(\d+)\.html"', 1))
         WITH ORDINALITY found(digits, place)
),
links AS MATERIALIZED (SELECT src, pos, dst FROM written WHERE dst IN (SELECT page_id FROM pages))"""


SITE = site()

GRAPH = """
pages AS (SELECT page_id FROM graph_vertices),
links AS MATERIALIZED (FROM graph_edges WHERE src IN (FROM pages) AND dst IN (FROM pages))"""

DEGREES = """
degrees AS MATERIALIZED (
    SELECT page_id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree
    FROM pages
    LEFT JOIN (SELECT dst AS page_id, count(*) AS n FROM links GROUP BY 1) i USING (page_id)
    LEFT JOIN (SELECT src AS page_id, count(*) AS n FROM links GROUP BY 1) o USING (page_id)
)"""

MERGED_OBJECTS = """
winners AS (
    FROM object_changes
    QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT object_name, coalesce(w.body, s.body) AS body, change_id,
           CASE WHEN change_id IS NULL THEN 'kept' WHEN s.body IS NULL THEN 'added' ELSE 'replaced' END AS state
    FROM site_objects s FULL JOIN winners w USING (object_name)
    WHERE change_id IS NULL OR w.body IS NOT NULL
)"""

# DuckDB uppercases one character at a time, so expand the sharp s to "ss" first (its uppercase form is two characters).
RESOLVED = f"""
fields AS (
    SELECT request_id, {to_utc("ts")} AS ts, url_path, upper(replace(coalesce(http_method, ''), 'ß', 'ss')) AS method,
           {strip_whitespace("country_header")} AS country,
           regexp_replace(
               ltrim(coalesce(nullif({strip_whitespace("file_param")}, ''),
                              list_filter(split(url_path, '/'), lambda part: part <> '')[-1], ''), '/'),
               '^html-pages/', '') AS file,
           if({strip_whitespace("forwarded_for")} = '', remote_addr, {strip_whitespace("split_part(forwarded_for, ',', 1)")})
               AS client_ip
    FROM web_requests
),
resolved AS MATERIALIZED (
    SELECT *, 'html-pages/' || nullif(file, '') AS object_name, method <> 'GET' AS unsupported,
           country IN {LISTED_COUNTRIES} AS listed, listed AND NOT unsupported AS denied
    FROM fields
)"""

EVENT_TYPE = """
CASE WHEN unsupported THEN 'not_implemented' WHEN listed THEN 'forbidden_country' WHEN file = '' THEN 'bad_request'
     WHEN size_bytes IS NULL THEN 'not_found' ELSE 'ok' END"""

VERSIONS = f"""
versions AS (
    SELECT object_name, {to_utc("changed_at")} AS since, change_id, body FROM object_changes
    QUALIFY row_number() OVER (PARTITION BY object_name, changed_at ORDER BY change_id DESC) = 1
)"""

_OUTCOME = f"""{EVENT_TYPE} AS event_type,
CASE event_type WHEN 'ok' THEN 200 WHEN 'not_found' THEN 404 WHEN 'not_implemented' THEN 501 ELSE 400 END AS status"""

_OBJECT_METADATA_COLUMNS = (
    "* EXCLUDE (body), octet_length(body) AS size_bytes, md5(body) AS object_md5"
)

CLASSIFIED = f"""{RESOLVED},
classified AS (
    SELECT *, {_OUTCOME} FROM resolved LEFT JOIN (SELECT {_OBJECT_METADATA_COLUMNS} FROM site_objects) USING (object_name)
)"""

CLASSIFIED_AS_OF = f"""{RESOLVED}, {VERSIONS},
seen AS (
    SELECT r.*, change_id AS seen_id, if(change_id IS NULL, s.size_bytes, v.size_bytes) AS size_bytes,
           if(change_id IS NULL, s.object_md5, v.object_md5) AS object_md5
    FROM resolved r
    LEFT JOIN (SELECT {_OBJECT_METADATA_COLUMNS} FROM site_objects) s ON s.object_name = r.object_name
    ASOF LEFT JOIN (SELECT {_OBJECT_METADATA_COLUMNS} FROM versions) v ON v.object_name = r.object_name AND r.ts >= v.since
),
classified AS (SELECT *, {_OUTCOME}, if(status IN (200, 404), seen_id, NULL) AS change_id FROM seen)"""

_RESPONSES_CTE = """
responses AS (
    SELECT *,
           CASE event_type WHEN 'not_implemented' THEN 'Not Implemented' WHEN 'not_found' THEN 'Not Found'
                WHEN 'forbidden_country' THEN 'Permission denied' WHEN 'bad_request' THEN 'Missing file name'
           END || chr(10) AS error_text,
           coalesce(strlen(error_text), size_bytes) AS body_bytes, coalesce(md5(error_text), object_md5) AS body_md5
    FROM classified
)"""

RESPONSES = f"{CLASSIFIED}, {_RESPONSES_CTE}"
RESPONSES_AS_OF = f"{CLASSIFIED_AS_OF}, {_RESPONSES_CTE}"


def sessions(requests: str) -> str:
    """Return CTEs that sessionize ``requests`` by client IP.

    The ``visits`` CTE excludes rows without a client IP and adds a per-client ``session`` number.
    """
    return f"""
pauses AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY client_ip ORDER BY ts, request_id) > INTERVAL 30 MINUTE, true)
              AS starts
    FROM {requests} WHERE client_ip <> ''
),
visits AS (SELECT *, sum(starts::INT) OVER (PARTITION BY client_ip ORDER BY ts, request_id) AS session FROM pauses)"""


def _json_field_or_default(key: str, default: str) -> str:
    return (
        f"if(NOT list_contains(json_keys(doc), '{key}'), {default}, {json_field(key)})"
    )


DECODED_EVENTS = f"""
payloads AS MATERIALIZED (
    SELECT message_id, {to_utc("published_at")} AS published_at, {decoded("payload")} AS text FROM topic_messages
),
decoded AS MATERIALIZED (
    SELECT message_id, published_at, doc IS NOT NULL AS valid, {format_iso_timestamp("published_at")} AS logged_at,
           {_json_field_or_default("country", "'unknown'")} AS country, {_json_field_or_default("file", "'unknown'")} AS file,
           {_json_field_or_default("path", "''")} AS path, {_json_field_or_default("remote_addr", "''")} AS remote_addr,
           {_json_field_or_default("ts", "logged_at")} AS event_ts
    FROM (SELECT *, {json_object_or_null("text")} AS doc FROM payloads)
)"""

_JSON_STRING_TYPE = "'VARCHAR'"
_LOG_TEXT_FIELDS = (
    "method",
    "path",
    "country",
    "file",
    "remote_addr",
    "reason",
    "object",
)

ACCESS_ENTRIES = f"""
raw_entries AS MATERIALIZED (
    SELECT entry_id, doc, {json_field("event_type", _JSON_STRING_TYPE)} AS event_type, {json_field("ts", _JSON_STRING_TYPE)} AS ts_text,
           {", ".join(f"{json_field(key, _JSON_STRING_TYPE)} AS {key}" for key in _LOG_TEXT_FIELDS)},
           if(event_type = 'ok', try_cast({json_field("size", "'BIGINT', 'UBIGINT'")} AS BIGINT), NULL) AS size
    FROM (SELECT DISTINCT entry_id, {json_object_or_null("log_line")} AS doc FROM access_lines)
),
entries AS MATERIALIZED (
    SELECT *, {parse_iso_timestamp("ts_text")} AS ts,
           CASE WHEN doc IS NULL THEN 'not_json'
                WHEN coalesce(event_type, '') NOT IN
                     ('ok', 'not_found', 'bad_request', 'forbidden_country', 'not_implemented') THEN 'bad_type'
                WHEN ts IS NULL THEN 'bad_time'
                WHEN event_type = 'ok' AND coalesce(size, -1) < 0 THEN 'bad_size' END AS problem
    FROM raw_entries
),
records AS (SELECT entry_id, event_type, ts, {", ".join(_LOG_TEXT_FIELDS)}, size FROM entries WHERE problem IS NULL)"""

DENIAL_PAIRS = f"""{ACCESS_ENTRIES}, {DECODED_EVENTS},
denials AS (FROM records WHERE event_type = 'forbidden_country'),
published AS (
    SELECT DISTINCT message_id, country, file, remote_addr, {parse_iso_timestamp("event_ts")} AS ts FROM decoded WHERE valid
),
pairs AS (
    SELECT entry_id, message_id, d.country, epoch_us(d.ts) - epoch_us(e.ts) AS wait_us
    FROM denials d JOIN published e
      ON d.country IS NOT DISTINCT FROM e.country AND d.file IS NOT DISTINCT FROM e.file
     AND d.remote_addr IS NOT DISTINCT FROM e.remote_addr AND d.ts BETWEEN e.ts AND e.ts + INTERVAL 5 SECOND
)"""
