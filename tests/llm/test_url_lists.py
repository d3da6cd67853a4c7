"""Tests for point-in-time URL screening against hand-computed cases and a per-capture replay of the lists."""

from __future__ import annotations

import random

import duckdb

from linkflow.llm import queries, tables
from linkflow.llm.url_lists import (
    SCREENED_CAPTURES_SQL,
    screen_captures,
    compute_validity_intervals,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_sorted_rows,
    shuffled_by,
)

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "number long, url string, fetched_at timestamp"


def day(number: int | None):
    return None if number is None else at(days=number)


def create_entries_df(spark, rows):
    return create_df(
        spark, [(*row[:3], day(row[3]), day(row[4])) for row in rows], ENTRIES_SCHEMA
    )


def run_url_screening(spark, captures, entries) -> list:
    captures_df = create_df(
        spark,
        [
            (capture_id, url, day(fetch_day))
            for capture_id, (url, fetch_day) in enumerate(captures)
        ],
        CAPTURES_SCHEMA,
    )
    screened_df = screen_captures(
        add_conflicting_columns(captures_df, "rule", "verdict"),
        create_entries_df(spark, entries),
    )
    return screened_df.orderBy("number").collect()


def reference_is_blocked(url: str, fetch_day: int, entries: list[tuple]) -> bool:
    host, *path = url.split("/")
    latest_entries, active_rules = {}, {}
    for entry in sorted(
        entries,
        key=lambda row: (
            row[3],
            ("remove", "allow", "block").index(row[2]),
            row[4] or 999,
        ),
    ):
        if entry[3] <= fetch_day:
            latest_entries[entry[:2]] = entry
    for list_name, pattern, action, _, expiry in latest_entries.values():
        rule_host, *rule_path = pattern.split("/")
        matches_url = (
            f".{host}".endswith(f".{rule_host}") and path[: len(rule_path)] == rule_path
        )
        if matches_url and action != "remove" and fetch_day < (expiry or 999):
            active_rules.setdefault(list_name, []).append(
                (len(rule_host), len(rule_path), action)
            )
    return any(max(rules)[2] == "block" for rules in active_rules.values())


def test_computes_validity_intervals_from_entries(spark):
    entries = [
        *[("x", "HTTP://Bad.Example./", "block", 1, None)] * 2,
        ("x", "bad.example", "remove", 3, None),
        ("x", "bad.example", " Block", 5, 6),
        ("x", "bad.example", "allow", 8, 20),
        ("x", "bad.example", "remove", 9, None),
        ("x", "bad.example", "block", 9, None),
        (None, "bad.example/A//b/", "block", 2, None),
        ("x", "late.example", "block", 4, 4),
        *(("x", pattern, "block", 1, None) for pattern in (None, "", "/path")),
        ("x", "odd.example", None, 1, None),
        ("x", "odd.example", "maybe", 1, None),
        ("x", "odd.example", "block", None, None),
    ]
    assert collect_sorted_rows(
        compute_validity_intervals(create_entries_df(spark, entries))
    ) == [
        ("", "bad.example/A/b", "block", day(2), None),
        ("x", "bad.example", "allow", day(8), day(9)),
        ("x", "bad.example", "block", day(1), day(3)),
        ("x", "bad.example", "block", day(5), day(6)),
        ("x", "bad.example", "block", day(9), None),
    ]


def test_screening_applies_rules_valid_at_fetch_time(spark):
    entries = [
        ("spam", "bad.example", "block", 2, None),
        ("spam", "bad.example", "remove", 6, None),
        ("spam", "bad.example/ok", "allow", 3, 5),
        ("malware", "cdn.bad.example", "block", 4, None),
        ("spam", "[::1]", "block", 0, None),
    ]
    cases = {
        ("http://bad.example/", 1): (False, None),
        ("https://user:made-up@WWW.Bad.Example.:8080?q=1", 2): (True, "bad.example"),
        ("bad.example/ok/page#top", 3): (False, "bad.example/ok"),
        ("http://bad.example/okay", 3): (True, "bad.example"),
        ("http://bad.example/ok", 5): (True, "bad.example"),
        ("http://cdn.bad.example/ok", 4): (True, "cdn.bad.example"),
        ("http://bad.example/", 6): (False, None),
        ("http://notbad.example/bad.example?u=x@bad.example", 3): (False, None),
        ("http://[::1]:80/", 0): (True, "[::1]"),
        ("http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000, 3): (
            True,
            "bad.example",
        ),
        (None, 3): (False, None),
        ("", 3): (False, None),
        ("http://bad.example/", None): (False, None),
    }
    actual = run_url_screening(spark, list(cases) * 2, entries)
    assert [(row.blocked, row.rule) for row in actual] == list(cases.values()) * 2
    assert actual[1].list_name == "spam"
    assert (actual[1].valid_from.astimezone(), actual[1].valid_to.astimezone()) == (
        day(2),
        day(6),
    )
    assert_conflicting_columns_preserved(actual)


def test_screening_matches_reference_with_skewed_host(spark, as_if_large):
    rng = random.Random(1)

    def generate_url() -> str:
        host = rng.choice(
            ["hot.example"] * 3 + ["a.hot.example", "b.example", "example"]
        )
        return "/".join([host, *rng.choices("pq", k=rng.randrange(3))])

    actions = ["block", "allow", "remove", "remove"]
    expiries = [None, *range(1, 30)]
    entries = [
        (
            rng.choice("xy"),
            generate_url(),
            rng.choice(actions),
            n % 30,
            rng.choice(expiries),
        )
        for n in range(150)
    ]
    captures = [
        (f"{generate_url()}/{capture_id}", rng.randrange(32))
        for capture_id in range(4000)
    ]
    actual = [row.blocked for row in run_url_screening(spark, captures, entries)]
    assert (
        actual
        == [
            reference_is_blocked(url, fetch_day, entries) for url, fetch_day in captures
        ]
        and 0.1 < sum(actual) / len(actual) < 0.9
    )


def test_query_matches_sql_and_does_not_shuffle_null_urls(spark, as_if_large, tmp_path):
    rng = random.Random(5)

    def generate_url() -> str:
        # Synthetic URLs covering the formats found in crawl data.
        prefix = rng.choice(["", "http://", "HTTPS://user@", " //"])
        host = rng.choice(
            [
                "a.example",
                "WWW.a.example",
                "b.example.",
                "x.b.example:8080",
                "[::1]",
                "",
            ]
        )
        return (
            prefix
            + host
            + rng.choice(["", "/", "/ads", "/Ads", "/ads//top?x=1", "/adsense#top"])
        )

    def generate_entry() -> tuple:
        action = rng.choice(["block", " Block", "allow", "remove", "warn", None])
        day_offsets = rng.choice([None, *range(12)]), rng.choice(
            [None, None, rng.randrange(15)]
        )
        return (
            rng.choice(["spam", "malware", None]),
            rng.choice([generate_url(), generate_url(), None]),
            action,
            *map(day, day_offsets),
        )

    captures = [
        (capture_id, generate_url(), day(rng.choice([None, *range(15)])))
        for capture_id in range(2000)
    ]
    rows_by_table = {
        tables.CAPTURES: captures + [(None, None, None)] * 4000,
        tables.URL_LISTS: [generate_entry() for _ in range(200)],
    }
    data_dir = write_corpus(tmp_path, rows_by_table)
    with duckdb.connect() as connection:
        for table in rows_by_table:
            connection.read_parquet(table.path_in(data_dir)).create_view(table.name)
        expected = connection.sql(SCREENED_CAPTURES_SQL).to_arrow_table()

    result_df = queries.screened_captures(spark, data_dir)
    with shuffled_by(spark) as shuffle_metrics:
        assert_same_rows(
            collect_sorted_rows(result_df),
            [tuple(row.values()) for row in expected.to_pylist()],
        )
    assert result_df.columns == expected.column_names and set(
        expected["action"].to_pylist()
    ) == {"block", "allow", None}
    assert shuffle_metrics["rows"] < 4000


def test_empty_tables(spark):
    assert run_url_screening(spark, [], [("x", "a.example", "block", 1, None)]) == []
    assert [
        row.blocked for row in run_url_screening(spark, [("a.example", 1)], [])
    ] == [False]
