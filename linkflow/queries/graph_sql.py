"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`linkflow.queries.graph`."""

from linkflow.queries.inputs_sql import DEGREES, GRAPH, QUINTILE_FRACTIONS

_DEGREES_BY_DIRECTION = f"""{GRAPH}, {DEGREES},
directed AS (
    SELECT 'in' AS direction, in_degree AS degree FROM degrees UNION ALL SELECT 'out', out_degree FROM degrees
)"""

_SIMPLE_GRAPH = f"""{GRAPH},
arcs AS MATERIALIZED (SELECT DISTINCT src, dst FROM links WHERE src <> dst),
ties AS MATERIALIZED (SELECT src, dst FROM arcs UNION SELECT dst, src FROM arcs)"""

DEGREE_TABLE = f"WITH {GRAPH}, {DEGREES} FROM degrees"

DEGREE_SUMMARY = f"""
WITH {_DEGREES_BY_DIRECTION}
SELECT direction, count(degree) AS pages, coalesce(min(degree), 0) AS min_degree,
       coalesce(max(degree), 0) AS max_degree, coalesce(avg(degree), 0) AS avg_degree,
       coalesce(median(degree), 0) AS median_degree,
       coalesce(quantile_cont(degree, {QUINTILE_FRACTIONS}), [0, 0, 0, 0, 0, 0]) AS quintiles
FROM (VALUES ('in'), ('out')) directions(direction) LEFT JOIN directed USING (direction)
GROUP BY direction
"""

DEGREE_DISTRIBUTION = f"""
WITH {_DEGREES_BY_DIRECTION}
SELECT direction, degree, count(*) AS pages,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / (SELECT count(*) FROM degrees) AS tail_share
FROM directed GROUP BY direction, degree
"""

ADJACENCY_FORWARD = f"""
WITH {GRAPH}
SELECT page_id, coalesce(list(dst ORDER BY pos) FILTER (dst IS NOT NULL), []) AS targets
FROM pages LEFT JOIN links ON src = page_id GROUP BY page_id
"""

ADJACENCY_FORWARD_CHUNKS = f"""
WITH {GRAPH},
numbered AS (
    SELECT page_id, pos, dst, ((row_number() OVER (PARTITION BY page_id ORDER BY pos) - 1) // 1000)::INT AS chunk
    FROM pages LEFT JOIN links ON src = page_id
)
SELECT page_id, chunk, coalesce(list(dst ORDER BY pos) FILTER (dst IS NOT NULL), []) AS targets
FROM numbered GROUP BY page_id, chunk
"""

ADJACENCY_REVERSE = f"""
WITH {GRAPH},
numbered AS (
    SELECT page_id, src, ((row_number() OVER (PARTITION BY page_id ORDER BY src) - 1) // 1000)::INT AS chunk
    FROM pages LEFT JOIN links ON dst = page_id
)
SELECT page_id, chunk, coalesce(list(src ORDER BY src) FILTER (src IS NOT NULL), []) AS sources
FROM numbered GROUP BY page_id, chunk
"""

LINK_HEALTH = f"""
WITH {_SIMPLE_GRAPH}
SELECT page_id, count(dst) AS out_links,
       (SELECT count(*) FROM graph_edges e WHERE e.src = page_id) - count(dst) AS broken_links,
       count(*) FILTER (dst = page_id) AS self_links, count(dst) - count(DISTINCT dst) AS repeated_links,
       (SELECT count(*) FROM arcs a JOIN arcs b ON a.src = b.dst AND a.dst = b.src WHERE a.src = page_id)
           AS mutual_pages,
       count(dst) = 0 AS dangling, page_id NOT IN (SELECT dst FROM arcs) AS orphan
FROM pages LEFT JOIN links ON src = page_id GROUP BY page_id
"""

WEAK_COMPONENTS = f"""
WITH RECURSIVE {_SIMPLE_GRAPH},
lowest(page_id, component) USING KEY (page_id) AS (
    SELECT page_id, page_id FROM pages
    UNION ALL
    SELECT dst, min(lowest.component)
    FROM lowest JOIN ties ON src = lowest.page_id JOIN recurring.lowest known ON known.page_id = dst
    WHERE lowest.component < known.component GROUP BY dst
)
SELECT page_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM lowest
"""

STRONG_COMPONENTS = f"""
WITH RECURSIVE {_SIMPLE_GRAPH},
paths(a, b) AS (SELECT page_id, page_id FROM pages UNION SELECT a, dst FROM paths JOIN arcs ON src = b),
members AS MATERIALIZED (
    SELECT p.a AS page_id, min(p.b) AS component, count(*) AS component_size
    FROM paths p JOIN paths q ON p.a = q.b AND p.b = q.a GROUP BY p.a
),
closed AS (
    SELECT s.component, bool_and(s.component = d.component) AS rank_trap
    FROM links JOIN members s ON s.page_id = src JOIN members d ON d.page_id = dst GROUP BY s.component
)
SELECT members.*, coalesce(rank_trap, false) AS rank_trap FROM members LEFT JOIN closed USING (component)
"""


def _shortest_paths_cte(name: str, start: str, end: str) -> str:
    return f"""
{name}(page_id, clicks) USING KEY (page_id) AS (
    SELECT min(page_id), 0 FROM pages
    UNION ALL
    SELECT DISTINCT {end}, clicks + 1 FROM {name} JOIN arcs ON {start} = page_id
    WHERE {end} NOT IN (SELECT page_id FROM recurring.{name})
)"""


CLICK_DEPTH = f"""
WITH RECURSIVE {_SIMPLE_GRAPH}, {_shortest_paths_cte("outward", "src", "dst")}, {_shortest_paths_cte("homeward", "dst", "src")}
SELECT p.page_id, o.clicks AS depth, h.clicks AS return_depth,
       (SELECT min(src) FROM arcs JOIN outward up ON up.page_id = src
        WHERE dst = p.page_id AND up.clicks = o.clicks - 1) AS parent
FROM pages p LEFT JOIN outward o USING (page_id) LEFT JOIN homeward h USING (page_id)
"""

LINK_TRIANGLES = f"""
WITH {_SIMPLE_GRAPH},
counted AS (SELECT src AS page_id, count(*) AS n FROM ties GROUP BY src),
closed AS (
    SELECT a.src AS page_id, count(*) AS t
    FROM ties a JOIN ties b ON a.src = b.src AND a.dst < b.dst JOIN ties c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY a.src
)
SELECT page_id, coalesce(n, 0) AS neighbours, coalesce(t, 0) AS triangles,
       coalesce(2 * t / (n * (n - 1)), 0) AS clustering
FROM pages LEFT JOIN counted USING (page_id) LEFT JOIN closed USING (page_id)
"""

RELATED_PAGES = f"""
WITH {_SIMPLE_GRAPH}
SELECT a.dst AS page_id, (row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst))::INT AS place,
       b.dst AS related_id, count(*) AS shared
FROM arcs a JOIN arcs b ON a.src = b.src AND a.dst <> b.dst
GROUP BY a.dst, b.dst
QUALIFY place <= 5
"""

SIMILAR_LINK_SETS = f"""
WITH {_SIMPLE_GRAPH},
sized AS (SELECT *, count(*) OVER (PARTITION BY src) AS n FROM arcs QUALIFY n >= 5)
SELECT a.src AS page_a, b.src AS page_b, count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.n, b.n
HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
"""

LINK_SET_COPIES = f"""
WITH {_SIMPLE_GRAPH},
sets AS (SELECT src AS page_id, list(dst ORDER BY dst) AS members FROM arcs GROUP BY src HAVING count(*) >= 5)
SELECT page_id, len(members) AS targets, min(page_id) OVER same AS original, count(*) OVER same AS copies
FROM sets WINDOW same AS (PARTITION BY members) QUALIFY copies > 1
"""

# Each iteration raises k to the minimum remaining degree and removes pages with at most k neighbours.
LINK_CORES = f"""
WITH RECURSIVE {GRAPH},
ties AS MATERIALIZED (SELECT src, dst FROM links WHERE src <> dst UNION SELECT dst, src FROM links WHERE src <> dst),
degrees AS (SELECT page_id, count(dst) AS neighbours FROM pages LEFT JOIN ties ON src = page_id GROUP BY 1),
peeled AS (
    SELECT page_id, neighbours AS degree, min(neighbours) OVER () AS k FROM degrees
    UNION ALL
    SELECT page_id, degree, greatest(k, min(degree) OVER ())
    FROM (
        SELECT p.page_id, p.k, count(o.page_id) FILTER (o.degree > o.k) AS degree
        FROM peeled p JOIN ties ON src = p.page_id LEFT JOIN peeled o ON o.page_id = dst
        WHERE p.degree > p.k GROUP BY 1, 2
    )
)
SELECT page_id, neighbours, k::INT AS core, count(*) OVER (ORDER BY k DESC) AS core_size
FROM degrees JOIN peeled USING (page_id) WHERE degree <= k
"""
