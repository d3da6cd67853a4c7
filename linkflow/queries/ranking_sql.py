"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`linkflow.queries.ranking`."""

from linkflow.queries.inputs_sql import (
    CLASSIFIED,
    DEGREES,
    GRAPH,
    MERGED_OBJECTS,
    QUINTILE_FRACTIONS,
    SITE,
    round_to_nine_digits,
    site,
)

_RANKS = f"""{DEGREES},
steps(iteration, page_id, out_degree, score, moved, settled) AS (
    SELECT 0, page_id, out_degree, 1 / count(*) OVER (), 0::DOUBLE, false FROM degrees
    UNION ALL
    SELECT iteration + 1, page_id, out_degree, next, abs(next - score),
           abs(sum(next) OVER () - sum(score) OVER ()) / sum(score) OVER () <= 0.005
    FROM (
        SELECT *, 0.15 / count(*) OVER () + 0.85 * coalesce(received, 0) AS next
        FROM steps LEFT JOIN (
            SELECT dst, sum(score / out_degree) AS received FROM links JOIN steps ON page_id = src GROUP BY dst
        ) ON dst = page_id
        WHERE NOT settled AND iteration < 200
    )
),
ranks AS MATERIALIZED (
    SELECT page_id, score, iteration AS iterations FROM steps QUALIFY iteration = max(iteration) OVER ()
)"""

_TOP_RANKED = f"""
best AS (
    SELECT (row_number() OVER (ORDER BY {round_to_nine_digits("score")} DESC, page_id))::INT AS place, page_id,
           page_id || '.html' AS page, score
    FROM ranks QUALIFY place <= 5
)"""

_WEIGHTS = """
weights AS (
    SELECT src, dst, count(*) AS links, count(*) / sum(count(*)) OVER (PARTITION BY src) AS weight
    FROM links GROUP BY src, dst
)"""


def _degree_statistics(direction: str) -> str:
    basic_stats = (
        f"coalesce({agg}({direction}_degree), 0) AS {direction}_{agg}"
        for agg in ("min", "max", "avg", "median")
    )
    quintiles = f"coalesce(quantile_cont({direction}_degree, {QUINTILE_FRACTIONS}), [0, 0, 0, 0, 0, 0])"
    return f"{', '.join(basic_stats)}, {quintiles} AS {direction}_quintiles"


CORPUS_RANK_REPORT = f"""
WITH RECURSIVE {SITE}, {_RANKS}, {_TOP_RANKED}
SELECT count(*) AS pages, coalesce(max(iterations), 0) AS iterations, coalesce(sum(score), 0) AS rank_sum,
       {_degree_statistics("in")}, {_degree_statistics("out")},
       (SELECT coalesce(list(page ORDER BY place), []) FROM best) AS top_pages,
       (SELECT coalesce(list(score ORDER BY place), []) FROM best) AS top_scores
FROM ranks JOIN degrees USING (page_id)
"""

RANK_STEP = f"""
WITH {GRAPH}, {_WEIGHTS}
SELECT page_id, coalesce(sum(weight), 0) / count(*) OVER () AS received,
       0.15 / count(*) OVER () + 0.85 * received AS score
FROM pages LEFT JOIN weights ON dst = page_id GROUP BY page_id
"""

PAGERANK = f"WITH RECURSIVE {GRAPH}, {_RANKS} FROM ranks"

TOP_PAGES = f"WITH RECURSIVE {GRAPH}, {_RANKS}, {_TOP_RANKED} FROM best"

RANK_QUINTILES = f"""
WITH RECURSIVE {GRAPH}, {_RANKS}
SELECT unnest([0, 20, 40, 60, 80, 100]) AS percentile,
       unnest(coalesce(quantile_cont(score, {QUINTILE_FRACTIONS}), [0, 0, 0, 0, 0, 0])) AS score
FROM ranks
"""

PAGERANK_TRACE = f"""
WITH RECURSIVE {GRAPH}, {_RANKS}
SELECT iteration, sum(score) AS rank_sum, sum(if(out_degree = 0, score, 0)) AS dangling_sum, max(score) AS max_score,
       if(sum(moved) < 1e-12, 0, sum(moved)) AS movement, iteration = max(iteration) OVER () AS stopped
FROM steps WHERE iteration > 0 GROUP BY iteration
"""

PAGERANK_RESUME = f"""
WITH RECURSIVE {GRAPH}, {_RANKS}
SELECT page_id, steps.score AS saved_score, iteration AS saved_iterations, ranks.score, iterations
FROM ranks JOIN steps USING (page_id) WHERE iteration = least(3, iterations)
"""

LINK_WEIGHTS = f"WITH {GRAPH}, {_WEIGHTS} FROM weights"

RANK_SOURCES = f"""
WITH RECURSIVE {GRAPH}, {_RANKS}, {_WEIGHTS},
flows AS (SELECT dst, src, 0.85 * score * weight AS contribution FROM weights JOIN ranks ON page_id = src)
SELECT dst AS page_id,
       (row_number() OVER (PARTITION BY dst ORDER BY {round_to_nine_digits("contribution")} DESC, src))::INT AS place,
       src, contribution, contribution / sum(contribution) OVER (PARTITION BY dst) AS share
FROM flows QUALIFY place <= 3
"""


def _site_ranks_subquery(objects: str) -> str:
    return f"(WITH RECURSIVE {site(objects)}, {_RANKS} FROM ranks JOIN degrees USING (page_id))"


RANK_SHIFT = f"""
WITH {MERGED_OBJECTS}
SELECT page_id, b.score AS score_before, a.score AS score_after, b.in_degree AS in_degree_before,
       a.in_degree AS in_degree_after, a.score / b.score AS ratio
FROM {_site_ranks_subquery("site_objects")} b FULL JOIN {_site_ranks_subquery("merged")} a USING (page_id)
"""

RANK_VS_TRAFFIC = f"""
WITH RECURSIVE {SITE}, {_RANKS}, {CLASSIFIED}
SELECT page_id, score, count(request_id) AS hits, count(DISTINCT nullif(client_ip, '')) AS clients,
       if(hits = 0, 0, hits / sum(count(request_id)) OVER () / (score / sum(score) OVER ())) AS traffic_ratio
FROM ranks JOIN pages USING (page_id) LEFT JOIN (FROM classified WHERE event_type = 'ok') USING (object_name)
GROUP BY page_id, score
"""

HUBS_AND_AUTHORITIES = f"""
WITH RECURSIVE {GRAPH},
arcs AS MATERIALIZED (SELECT 0 AS parity, src, dst FROM links UNION ALL SELECT 1, dst, src FROM links),
halves(half, page_id, score) AS (
    SELECT 0, page_id, 1::DOUBLE FROM pages
    UNION ALL
    SELECT half + 1, dst, sum(score) / sum(sum(score)) OVER ()
    FROM halves JOIN arcs ON src = page_id AND parity = half % 2 WHERE half < 40 GROUP BY half, dst
)
SELECT page_id, sum(if(half = 40, score, 0)) AS hub, sum(if(half = 39, score, 0)) AS authority
FROM halves GROUP BY page_id
"""
