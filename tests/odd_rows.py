"""A small edge-case dataset in which one hot key accounts for about a third of each larger table.

All data is synthetic, including the addresses and the deliberately corrupted bytes and log lines.
"""

from __future__ import annotations

import json
import random

from linkflow.sources import tables
from tests.support import at, make_edge_rows, page, request

LARGE_ID = 999_999_999_999_999_999
INT64_OVERFLOW = 2**63


def make_edge_case_tables() -> dict[tables.Table, list[tuple]]:
    rng = random.Random(7)
    adjacency = _make_graph(rng)
    return {
        tables.SITE_OBJECTS: _make_objects(rng),
        tables.OBJECT_CHANGES: _make_changes(),
        tables.GRAPH_VERTICES: [(page_id,) for page_id in adjacency],
        tables.GRAPH_EDGES: make_edge_rows({**adjacency, 555: [0, 1]}),
        tables.WEB_REQUESTS: _make_requests(rng),
        tables.ACCESS_LINES: _make_access_lines(),
        tables.TOPIC_MESSAGES: _make_messages(),
        tables.AUDIT_LINES: _make_audit_lines(rng),
    }


def _make_objects(rng: random.Random) -> list[tuple]:
    pages = {
        0: page(
            1,
            1,
            "007",
            0,
            4,
            INT64_OVERFLOW,
            INT64_OVERFLOW - 1,
            "000",
            LARGE_ID,
            LARGE_ID + 1,
            "0" * 30 + "2",
        ),
        1: b'<!-- <A\r\n\x0bHREF="2.HTML"> --><a class="x" href="3.html">'
        b"<a href='3.html'><a\xc2\xa0href=\"3.html\"><a ",
        2: b"",
        3: b'\xe2\x82<a href="0.html"\xff\xed\xa0\x80\xf0\x9f',
        7: "\ufeffé\r\n".encode() + page(7, 5),
        LARGE_ID: page(0, 2**40),
        **{
            n: page(*(rng.choice([0, rng.randrange(10, 45), n + 1]) for _ in range(80)))
            for n in range(10, 40)
        },
    }
    invalid_page_names = [
        "007.html",
        "old/7.html",
        "7.html.bak",
        "8.html\n",
        "8.HTML",
        "_menü 1.html",
        "/0.html",
    ]
    invalid_page_names.append(f"{LARGE_ID + 1}.html")
    return [
        *((f"html-pages/{n}.html", body) for n, body in pages.items()),
        *((f"html-pages/{name}", page(1)) for name in invalid_page_names),
        ("HTML-PAGES/4.html", page(0)),
        ("html-pages2/4.html", b""),
    ]


def _make_changes() -> list[tuple]:
    changes = [
        (2, "0.html", at(hours=2), page(4, 1, 2**40)),
        (1, "0.html", at(hours=2), None),
        (9, "0.html", at(hours=1), page(3)),
        (3, "1.html", at(hours=3), None),
        (4, "1.html", at(hours=1), page(0)),
        (5, "4.html", at(), b""),
        (5, "4.html", at(), b""),
        (6, "6.html", at(hours=1), None),
        (7, "7.html", at(minutes=10), None),
        (8, "7.html", at(hours=4), page(0)),
        (10, f"{2**40}.html", at(hours=1), page(1, 7)),
        (11, "style.css", at(hours=1), b"\xff"),
    ]
    return [
        (change_id, f"html-pages/{name}", changed_at, body)
        for change_id, name, changed_at, body in changes
    ]


def _make_graph(rng: random.Random) -> dict[int, list]:
    adjacency = {
        n: [rng.choice([0, rng.randrange(60), rng.randrange(64)]) for _ in range(40)]
        for n in range(1, 58)
    }
    shared_targets = list(range(1, 10))
    return {
        **adjacency,
        0: [rng.choice([0, rng.randrange(60), rng.randrange(60)]) for _ in range(1500)],
        -INT64_OVERFLOW: [0, None],
        INT64_OVERFLOW - 1: [-INT64_OVERFLOW, INT64_OVERFLOW - 1],
        58: [100, 110],
        59: [],
        **{n: [n + 1] for n in range(100, 106)},
        106: [106],
        110: [111],
        111: [110],
        120: [121],
        121: [None],
        130: [],
        **{
            140: shared_targets,
            141: shared_targets[::-1] + [141, 1],
            142: shared_targets,
        },
        **{
            143: shared_targets + [10],
            144: shared_targets[:8],
            145: shared_targets[:7],
        },
    }


def _make_requests(rng: random.Random) -> list[tuple]:
    edge_cases = [
        {"path": None, "method": None, "peer": None},
        {"path": None, "country": "Iran", "peer": None},
        {"path": "/a//0.html/", "method": "gEt"},
        {"method": "GET ", "country": "Iran"},
        {"method": "straße"},
        {"file": "\u3000/html-pages//0.html\x1f"},
        {"file": "/"},
        {"path": "/html-pages/"},
        {
            "path": '/a"b\\😀\n.html',
            "country": "\xa0North Korea\t",
            "forwarded": ", 192.0.2.9",
        },
        {"country": "north-korea."},
        {"country": "Cuba\u200b"},
        {"path": f"/{LARGE_ID + 1}.html", "ts": at(seconds=1)},
        {
            "country": "Syria",
            "ts": at(days=6, hours=2, minutes=30),
            "peer": "192.0.2.7",
        },
        {"ts": at(days=6, hours=2, minutes=40), "peer": "192.0.2.7"},
        {"ts": at(days=6, hours=2, minutes=40, microseconds=1), "peer": "192.0.2.7"},
        {
            "path": "/1.html",
            "ts": at(days=6, hours=3, minutes=10, microseconds=1),
            "peer": "192.0.2.7",
        },
        {"ts": at(days=6, hours=3, minutes=40, microseconds=2), "peer": "192.0.2.7"},
        {"country": "Iraq", "ts": at(days=-25000, microseconds=120)},
    ]
    typical_cases = [
        {
            "path": f"/{rng.choice([0, rng.randrange(12), rng.randrange(45)])}.html",
            "ts": at(
                minutes=rng.choice([120, rng.randrange(3000), rng.randrange(300)])
            ),
            "country": rng.choice(["Avaria"] * 8 + ["Cuba", "Sudan", "sudan", None]),
            "forwarded": rng.choice(
                ["10.0.0.1", f" 10.0.1.{rng.randrange(20)} ,192.0.2.1", "\t"]
            ),
            "peer": rng.choice(["", None, f"2001:db8::{rng.randrange(9)}"]),
        }
        for _ in range(2400)
    ]
    return [
        request(request_id, **fields)
        for request_id, fields in enumerate(edge_cases + typical_cases)
    ]


def _make_denial(seconds: float, **fields: object) -> dict:
    ts = at(seconds=seconds).isoformat()
    return {
        "country": "Iran",
        "file": "0.html",
        "remote_addr": "10.0.0.1",
        "ts": ts,
        **fields,
    }


def _make_access_lines() -> list[tuple]:
    ok_event = {"event_type": "ok", "ts": at().isoformat(), "file": "0.html", "size": 3}
    timestamps = [
        f"2025-02-{suffix}"
        for suffix in ("30T00:00:00+00:00", "03T24:00:00+00:00", "03T00:00:60+00:00")
    ]
    timestamps.append("2025-03-03T00:00:00Z")
    records = [
        *(
            {**ok_event, "size": size}
            for size in (0, -1, 1.0, "3", None, True, INT64_OVERFLOW, 2**40)
        ),
        *(
            {**ok_event, "ts": ts}
            for ts in (
                *timestamps,
                at().isoformat() + "\n",
                5,
                at(days=1, microseconds=-1).isoformat(),
            )
        ),
        *(
            {**ok_event, "file": file}
            for file in (
                *"abcdefghijkZ",
                "\uffff",
                "😀",
                "",
                None,
                7,
                ["a"],
                {"file": "a"},
            )
        ),
        *(
            {**ok_event, "event_type": event_type}
            for event_type in (
                "OK",
                None,
                1,
                "not_found",
                "bad_request",
                "not_implemented",
            )
        ),
        *(
            {"event_type": "forbidden_country", **_make_denial(seconds)}
            for seconds in (0, 5, 5.000001, 100, *[200] * 30)
        ),
        {"event_type": "forbidden_country", **_make_denial(301, remote_addr=None)},
        {"event_type": "forbidden_country", **_make_denial(401, file="null")},
    ]
    text = json.dumps(ok_event)
    malformed_lines = [
        None,
        "",
        "restarting",
        text[:-1],
        text + text,
        text + "]",
        f"[{text}]",
    ]
    noncanonical_lines = [
        f" {text}\n",
        text[:-1] + ',"size":9}',
        text.replace('"ok"', '"o\\u006b"'),
    ]
    lines = list(
        enumerate([*map(json.dumps, records), *malformed_lines, *noncanonical_lines])
    )
    return lines + [lines[0]] * 40 + lines[-12:]


def _make_messages() -> list[tuple]:
    events = [
        *(_make_denial(seconds) for seconds in (0, 50, *[198] * 20)),
        _make_denial(300, remote_addr=None),
        _make_denial(400, file=None),
        _make_denial(0, ts="yesterday", path="two\nlines\r", file="😀"),
        {},
        {
            "Country": "x",
            "file": 12,
            "path": False,
            "remote_addr": ["a", {"z": 1, "b": None}],
            "meta": {"ts": 1},
        },
    ]
    payloads = [
        *(json.dumps(event).encode() for event in events),
        *(
            b' {"file":"a","file":null,"path":null,"path":"b"}\r\n',
            b'{"file":"\xff\xe2\x82"}',
        ),
        *(
            b"",
            b"{bad",
            b"{'a':'x'}",
            b'{"a":1} junk',
            b'{"a":1}]}',
            b"{},{}",
            b"[]",
            b"null",
            b"3",
            b"\xff\x00",
        ),
    ]
    messages = [
        (message_id, at(minutes=message_id / 2), payload)
        for message_id, payload in enumerate(payloads)
    ]
    return messages + [messages[0]] * 20 + [messages[-1]]


def _make_audit_lines(rng: random.Random) -> list[tuple]:
    def make_line(
        event_ts: object, logged_offset_seconds: float, **fields: object
    ) -> str:
        logged_at = at(seconds=logged_offset_seconds).isoformat()
        return json.dumps(
            {"country": "Iran", "event_ts": event_ts, "logged_at": logged_at, **fields}
        )

    start_ts = at().isoformat()
    lines = [
        *(
            make_line(start_ts, rng.choice([1, rng.uniform(-50, 200_000)]))
            for _ in range(60)
        ),
        *(make_line(start_ts, 2, file=file) for file in (None, "null", 7, "7", "")),
        *(make_line(event_ts, 3) for event_ts in ("last night", None)),
        *("", "{}", '{"country": "Cu', "two\nlines"),
    ]
    return [(3 * index, text) for index, text in reversed(list(enumerate(lines)))]
