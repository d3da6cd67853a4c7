"""DuckDB reference SQL for the queries in :mod:`linkflow.queries.corpus`."""

from linkflow.functions.html import FILLER_TEXT
from linkflow.queries.inputs_sql import MERGED_OBJECTS, SITE, VERSIONS

SCAN_PAGES = (
    f"WITH {SITE} SELECT page_id, octet_length(body) AS size_bytes, html FROM pages"
)

SCAN_OBJECTS = """
SELECT object_name, if(starts_with(object_name, 'html-pages/'), object_name[12:], NULL) AS file,
       octet_length(body) AS size_bytes, md5(body) AS body_md5
FROM site_objects
"""

CORPUS_VALIDATE = f"""
WITH {SITE},
gaps AS (SELECT page_id, lag(page_id + 1, 1, 0) OVER (ORDER BY page_id) AS expected FROM pages)
SELECT 'missing' AS problem, 'html-pages/' || expected || '.html' AS object_name, page_id - expected AS affected
FROM gaps WHERE page_id > expected
UNION ALL SELECT 'empty', object_name, 1 FROM pages WHERE html = ''
UNION ALL SELECT 'bad_encoding', object_name, 1 FROM pages WHERE encode(html) <> body
UNION ALL SELECT 'stray', object_name, 1 FROM site_objects ANTI JOIN pages USING (object_name)
WHERE starts_with(object_name, 'html-pages/')
"""

EXTRACT_LINKS = f"WITH {SITE} SELECT src, pos, dst FROM written"

BROKEN_LINKS = f"""
WITH {SITE}
SELECT coalesce(nullif(ltrim(digits, '0'), ''), '0') AS target, count(*) AS links,
       count(DISTINCT src) AS sources, min(src) AS first_source
FROM written ANTI JOIN pages ON dst = page_id
GROUP BY 1
"""

IGNORED_ANCHORS = rf"""
WITH {SITE}
SELECT page_id, len(regexp_extract_all(html, '<[aA][ \t-\r]')) AS anchors, coalesce(n, 0) AS recognized,
       anchors - recognized AS ignored
FROM pages LEFT JOIN (SELECT src AS page_id, count(*) AS n FROM written GROUP BY 1) USING (page_id)
WHERE ignored > 0
"""

LINK_GRAPH_BUILD = f"""
WITH {SITE}
SELECT src, (row_number() OVER (PARTITION BY src ORDER BY pos) - 1)::INT AS pos, dst FROM links
"""

WRITE_PAGES = f"""
WITH {SITE}
SELECT page_id || '.html' AS file_name, page_id, strlen(html) AS size_bytes, md5(html) AS file_md5 FROM pages
"""

RENDER_PAGES = f"""
WITH bodies AS (
    SELECT src AS page_id, count(*) AS links,
           string_agg('{FILLER_TEXT}\n<p>\n<a HREF="' || dst || '.html"> This is a link </a>\n<p>\n',
                      '' ORDER BY pos) AS body
    FROM graph_edges WHERE dst IS NOT NULL GROUP BY src
),
pages AS (
    SELECT page_id, coalesce(links, 0) AS links,
           concat('<!DOCTYPE html>\n<html>\n<body>\n', body, '</body>\n</html>\n') AS html
    FROM graph_vertices LEFT JOIN bodies USING (page_id)
)
SELECT page_id, page_id || '.html' AS file_name, links, strlen(html) AS size_bytes, md5(html) AS html_md5 FROM pages
"""

OBJECT_CHANGES_MERGE = f"""
WITH {MERGED_OBJECTS}
SELECT object_name, octet_length(body) AS size_bytes, md5(body) AS body_md5, change_id, state FROM merged
"""

OBJECT_HISTORY = f"""
WITH {VERSIONS},
turns AS (
    FROM (FROM versions UNION ALL SELECT object_name, NULL, NULL, body FROM site_objects)
    QUALIFY body IS DISTINCT FROM lag(body) OVER (PARTITION BY object_name ORDER BY since NULLS FIRST)
)
SELECT object_name, (count(body) OVER in_order)::INT AS version, since AS valid_from, change_id,
       lead(since) OVER in_order AS valid_to, lead(if(body IS NULL, 'deleted', 'replaced')) OVER in_order AS ended_by,
       octet_length(body) AS size_bytes, md5(body) AS body_md5
FROM turns WINDOW in_order AS (PARTITION BY object_name ORDER BY since NULLS FIRST) QUALIFY body IS NOT NULL
"""

PAGE_FOLDER_SYNC = rf"""
WITH {MERGED_OBJECTS}
SELECT split_part(object_name, '/', 2) AS file_name,
       CASE WHEN s.body IS NULL THEN 'added' WHEN m.body IS NULL THEN 'stale' WHEN s.body = m.body THEN 'kept'
            ELSE 'replaced' END AS action,
       octet_length(s.body) AS old_bytes, octet_length(m.body) AS new_bytes
FROM site_objects s FULL JOIN merged m USING (object_name)
WHERE regexp_full_match(object_name, 'html-pages/(0|[1-9]\d{{0,17}})\.html')
"""
