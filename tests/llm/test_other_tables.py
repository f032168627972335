"""Operators on vectors, archives and chats, over small tables that the tests build."""

from __future__ import annotations

import gzip
import hashlib
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmart.llm import neighbours, tool_calls, warc
from clickmart.llm.components import _point_larger, connected_components


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2), (200, 201)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}, 201: 200}


def test_a_node_with_very_many_neighbours_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    edges = spark.range(1, 40_001, 1, 8).selectExpr("id AS a", "IF(id % 2 = 0, 0, id - 1) AS b")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        pointed = _point_larger(edges)
        assert {r.b for r in pointed.collect()} == {0}
        assert "skew=true" in pointed._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def vector_rows():
    generator = np.random.default_rng(4)
    centres = generator.standard_normal((8, 24))
    rows = [(i, [float(v) for v in centres[i % 8] + 0.6 * generator.standard_normal(24)], 0.0) for i in range(3000)]
    rows += [(i, rows[0][1], 1.0) for i in range(3000, 3600)]  # one vector with many copies
    return rows + [(4000, None, 0.0), (4020, [0.0] * 24, 0.0), (4040, [1.0] * 5, 0.0), (4060, [float("nan")] + [1.0] * 23, 0.0), (None, [1.0] * 24, 0.0)]


def test_nearest_finds_nine_tenths_of_the_true_neighbours(spark):
    rows = vector_rows()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double").repartition(4)
    found: dict[int, list] = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=10, block_rows=200, sample_rows=500).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r)
    good = rows[:3600]
    vectors, hits = np.array([r[1] for r in good]), 0
    assert sorted(found) == [i for i in range(0, 3600, 20)]
    for query, own in found.items():
        products = vectors @ vectors[query]
        order = [int(i) for i in np.lexsort((np.arange(len(good)), -np.round(products, 9))) if i != query][:10]
        hits += len({r.vec_id for r in own} & set(order))
        assert [r.rank for r in own] == list(range(1, 11))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
    assert hits >= 0.9 * 10 * len(found)


def test_nearest_with_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert neighbours.nearest(few.limit(0), F.lit(True)).count() == 0


def arc(version: int, captures: list[tuple[str, str, bytes]]) -> bytes:
    fields = "URL IP-address Archive-date Content-type " + ("Result-code Checksum Location Offset Filename " if version == 2 else "")
    block = f"{version} 0 test\n{fields}Archive-length\n".encode()
    parts = [f"filedesc://t.arc 0.0.0.0 20200101000000 text/plain {len(block)}\n".encode(), block, b"\n"]
    for url, date, content in captures:
        middle = "200 - - 0 t.arc " if version == 2 else ""
        parts += [f"{url} 192.0.2.7 {date} text/html {middle}{len(content)}\n".encode(), content, b"\n"]
    return b"".join(parts)


def http(place: int, body: bytes) -> bytes:
    return b"HTTP/1.1 200 OK\r\nX-Place: %d\r\n\r\n" % place + body


@pytest.mark.parametrize("packed", [False, True])
def test_archives_convert_to_warc(spark, tmp_path, packed):
    long, short = b"<p>" + b"y" * 200, b"tiny"
    first = [("http://a/with space", "20200102", http(9, long)), ("http://b", "20200102030405", http(2, short)), ("dns:c", "bad", b"c 192.0.2.1")]
    second = [("http://d", "20200102030405", http(4, long)), ("http://e", "20200102030405", http(5, short)), ("http://f", "20200102030405", http(6, b"\n\n" * 80))]
    for name, version, captures in (("one", 1, first), ("two", 2, second)):
        data = arc(version, captures)
        (tmp_path / f"{name}.arc").write_bytes(gzip.compress(data) if packed else data)
    archives = spark.createDataFrame([(str(tmp_path / "one.arc"),), (str(tmp_path / "two.arc"),)], "file string")
    files = warc.convert_archives(archives, order_field="X-Place")
    assert files.agg(F.sum("records")).first()[0] == 6
    found = {r.url: r for r in warc.read_captures(files, order_field="X-Place").collect()}
    assert [found[u].record_type for u in ("http://a/with space", "http://b", "dns:c", "http://d", "http://e", "http://f")] == [
        "revisit", "response", "resource", "response", "response", "response",
    ]
    assert found["http://a/with space"].refers_to == 4 and found["http://d"].refers_to is None
    assert found["http://a/with space"].payload_bytes == len(long)
    assert found["http://a/with space"].payload_digest == hashlib.sha256(long).hexdigest()
    assert found["http://f"].payload_bytes == 160


def test_bad_archives_are_reported(spark, tmp_path):
    (tmp_path / "bad.arc").write_bytes(arc(2, []) + b"http://a 192.0.2.7 20200101 text/html 5\nhello\n")
    archives = spark.createDataFrame([(str(tmp_path / "bad.arc"),)], "file string")
    with pytest.raises(Exception, match="doesn't fit the archive's version"):
        warc.convert_archives(archives, order_field="X-Place")
    assert warc.warc_date("20209999") == "1970-01-01T00:00:00Z" and warc.warc_date("2020") == "2020-01-01T00:00:00Z"


def test_the_smallest_place_stays_whatever_its_size(spark, tmp_path):
    """Archives of one name in two folders, places of 19 digits next to missing ones, and repeated or missing paths."""
    body, paths = b"<p>" + b"z" * 200, []
    places = [[2**63 - 1, 10**18 + 7, None], [10**18 + 3, 10**18 + 4, 2**70]]
    for folder, own in zip("ab", places):
        (tmp_path / folder).mkdir()
        captures = [
            (f"http://{folder}{i}", "2020", b"HTTP/1.1 200 OK\r\n\r\n" + body if place is None else http(place, body)) for i, place in enumerate(own)
        ]
        (tmp_path / folder / "same.arc").write_bytes(arc(1, captures))
        paths.append((str(tmp_path / folder / "same.arc"), 1))
    archives = spark.createDataFrame([*paths, paths[0], (None, 1)], "file string, records int")
    found = warc.read_captures(warc.convert_archives(archives, order_field="X-Place"), order_field="X-Place").collect()
    assert sorted((r.url, r.place, r.record_type, r.refers_to) for r in found) == [
        ("http://a0", 2**63 - 1, "revisit", 10**18 + 3),
        ("http://a1", 10**18 + 7, "revisit", 10**18 + 3),
        ("http://a2", None, "revisit", 10**18 + 3),
        ("http://b0", 10**18 + 3, "response", None),
        ("http://b1", 10**18 + 4, "revisit", 10**18 + 3),
        ("http://b2", None, "revisit", 10**18 + 3),
    ]
    assert warc.read_captures(warc.convert_archives(archives.limit(0), order_field="X-Place"), order_field="X-Place").count() == 0


def test_canonical_json():
    assert tool_calls.canonical_json({"b": [1.0, 1.5], "a": {"é": None}}) == '{"a":{"é":null},"b":[1,1.5]}'
    with pytest.raises(ValueError):
        tool_calls.canonical_json(float("nan"))


SCHEMAS = {"add": {"type": "object", "properties": {"n": {"type": "integer", "minimum": 1}}, "required": ["n"], "additionalProperties": False}}


def test_tool_calls(spark):
    """The chats are made up for this test."""
    call = "array<struct<id:string,parent_id:string,name:string,arguments:string>>"
    messages = [
        (1, 0, None, [("a", None, "add", '{"n": 2.0}'), ("b", "a", "add", '{"n": 0, "x": 1}')], None),
        (1, 1, "three", None, "b"),
        (1, 2, "two", None, "a"),
        (1, 2, "two", None, "a"),
        (1, 3, "late", None, "a"),
        (1, 4, None, [("c", "b", "add", "{broken"), ("a", "c", "add", "{}"), ("d", "e", "add", '{"n":1}'), ("e", "d", "add", '{"n":1}')], None),
        (2, 0, "stray", None, "a"),
        (2, 1, None, [(None, None, "other", None), None], None),
        (None, 0, None, [("a", None, "add", '{"n":3}')], None),
    ]
    df = spark.createDataFrame(messages, f"conv_id long, turn long, text string, tool_calls {call}, tool_call_id string")
    rows = tool_calls.link_tool_calls(df, SCHEMAS).collect()
    again = {(r.turn, r.status, r.level, r.event) for r in rows if (r.conv_id, r.call_id) == (1, "a") and r.turn > 0}
    assert again == {
        (3, "repeated", None, '{"id":"a","name":null,"result":"late"}'),
        (4, "invalid", 3, '{"arguments":{},"id":"a","name":"add","result":null}'),
    }
    found = {(r.conv_id, r.call_id): r for r in rows if (r.conv_id, r.call_id) != (1, "a") or r.turn == 0}
    assert len(rows) == len(found) + len(again)
    assert {k: (v.status, v.level) for k, v in found.items() if k[0] is not None} == {
        (1, "a"): ("linked", 0),
        (1, "b"): ("invalid", 1),
        (1, "c"): ("invalid", 2),
        (1, "d"): ("circular", None),
        (1, "e"): ("circular", None),
        (2, "a"): ("unrequested", None),
        (2, "unnamed:1:0"): ("invalid", 0),
    }
    assert found[1, "a"].event == '{"arguments":{"n":2},"id":"a","name":"add","result":"two"}'
    assert found[1, "b"].errors == ["arguments.n: out of range", "arguments.x: unknown"]
    assert found[None, "a"].status == "unanswered"
    assert tool_calls.link_tool_calls(df.limit(0), SCHEMAS).count() == 0


def test_calls_that_reuse_an_id_are_all_kept(spark):
    """The chats are made up for this test."""
    call = "array<struct<id:string,parent_id:string,name:string,arguments:string>>"

    def add(n, parent=None):
        return ("call_0", parent, "add", f'{{"n":{n}}}')

    messages = [
        (1, 0, "early", None, "call_0"),
        (1, 1, None, [add(1)], None),
        (1, 2, "one", None, "call_0"),
        (1, 3, None, [add(2, "call_0")], None),
        (1, 5, None, [add(2, "call_0")], None),
        (1, 5, None, [add(2, "call_0")], None),
        (1, 6, "one", None, "call_0"),
        (1, 7, "more", None, "call_0"),
        (2, 1, None, [add(9), add(8), add(7)], None),
        (2, 2, "nine", None, "call_0"),
        (2, 3, "eight", None, "call_0"),
        (3, 1, None, [add(1)], None),
        (3, 1, None, [add(2)], None),
        (3, 2, "one of them", None, "call_0"),
        (4, None, None, [add(1)], None),
        (4, None, "no turn", None, "call_0"),
        (5, None, None, [(None, None, "add", '{"n":1}')], None),
        (5, None, None, [(None, None, "add", '{"n":2}')], None),
        (None, 1, None, [add(1)], None),
        (None, 1, None, [add(2)], None),
        (None, 2, "whose", None, "call_0"),
    ]
    df = spark.createDataFrame(messages, f"conv_id long, turn long, text string, tool_calls {call}, tool_call_id string")
    found = []
    for r in tool_calls.link_tool_calls(df, SCHEMAS).collect():
        event = json.loads(r.event)
        found.append((r.conv_id, r.turn, r.place, r.level, r.status, event.get("arguments", {}).get("n"), event["result"]))
    assert sorted(found, key=repr) == sorted(
        [
            (1, 0, None, None, "unrequested", None, "early"),
            (1, 1, 0, 0, "linked", 1, "one"),
            (1, 3, 0, 1, "unanswered", 2, None),
            (1, 5, 0, 2, "linked", 2, "one"),
            (1, 7, None, None, "repeated", None, "more"),
            (2, 1, 0, 0, "linked", 9, "nine"),
            (2, 1, 1, 0, "linked", 8, "eight"),
            (2, 1, 2, 0, "repeated", 7, None),
            (3, 1, 0, 0, "linked", 1, "one of them"),
            (3, 1, 0, 0, "repeated", 2, None),
            (4, None, 0, 0, "linked", 1, "no turn"),
            (5, None, 0, 0, "unanswered", 1, None),
            (5, None, 0, 0, "unanswered", 2, None),
            (None, 1, 0, None, "unanswered", 1, None),
            (None, 1, 0, None, "unanswered", 2, None),
            (None, 2, None, None, "unrequested", None, "whose"),
        ],
        key=repr,
    )


def test_long_chains_of_calls_take_few_rounds(spark):
    chain = spark.range(500).select(
        F.lit(1).alias("conv_id"), F.col("id").cast("string").alias("call_id"), F.when(F.col("id") > 0, (F.col("id") - 1).cast("string")).alias("parent_id")
    )
    assert {r.call_id: r.level for r in tool_calls.call_levels(chain).collect()} == {str(i): i for i in range(500)}


def test_cut_off_characters_and_unknown_schemas(spark):
    """The chat is made up for this test; its arguments hold half an emoji."""
    call = "array<struct<id:string,parent_id:string,name:string,arguments:string>>"
    arguments = ['{"n": 1, "t": "\\ud83d"}', '{"n": 1, "\\udc00": 0}', '{"n": "\\ud83d', '{"n": null}', '{"n": true, "t": "' + "x" * 1_000_000 + '"}']
    messages = [(1, i, None, [(str(i), None, "add", a)], None, "x") for i, a in enumerate(arguments)]
    df = spark.createDataFrame(messages, f"conv_id long, turn long, text string, tool_calls {call}, tool_call_id string, level string")
    schema = {"type": "object", "properties": {"n": {"type": ["integer", "null"]}, "t": {"type": "string"}}, "additionalProperties": False}
    rows = {r.turn: r for r in tool_calls.link_tool_calls(df, {"add": schema}).collect()}
    assert [rows[i].status for i in range(5)] == ["unanswered", "invalid", "invalid", "unanswered", "invalid"]
    assert json.loads(rows[0].event)["arguments"] == {"n": 1, "t": "\ud83d"}
    assert rows[1].errors == ["arguments.\\udc00: unknown"] and rows[4].errors == ["arguments.n: not of type integer or null"]
    for bad in ({"pattern": "a"}, {"type": "text"}, {"properties": {"n": {"items": {"format": "x"}}}}):
        with pytest.raises(ValueError):
            tool_calls.link_tool_calls(df, {"add": bad})


def test_links_equal_walking_through_each_chat(spark):
    """Random made-up chats in which ids are called again and results go missing or come twice."""
    pick = random.Random(8)
    messages, expected = [], []
    for conv in range(60):
        open_calls, seen = {}, {}
        for turn in range(pick.randrange(12)):
            name = pick.choice("abc")
            if pick.random() < 0.5:
                messages.append((conv, turn, None, [(name, None, "add", f'{{"n":{turn + 1}}}')], None))
                if name in open_calls:
                    expected.append((conv, open_calls[name], name, "unanswered", None))
                open_calls[name], seen[name] = turn, True
            else:
                messages.append((conv, turn, f"r{turn}", None, name))
                if name in open_calls:
                    expected.append((conv, open_calls.pop(name), name, "linked", f"r{turn}"))
                else:
                    expected.append((conv, turn, name, "repeated" if name in seen else "unrequested", f"r{turn}"))
        expected += [(conv, turn, name, "unanswered", None) for name, turn in open_calls.items()]
    call = "array<struct<id:string,parent_id:string,name:string,arguments:string>>"
    df = spark.createDataFrame(messages, f"conv_id long, turn long, text string, tool_calls {call}, tool_call_id string").repartition(5)
    rows = tool_calls.link_tool_calls(df, SCHEMAS).collect()
    found = [(r.conv_id, r.turn, r.call_id, r.status, json.loads(r.event)["result"]) for r in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_tree_search_finds_all_leaves_within_reach():
    generator = np.random.default_rng(1)
    tree = neighbours.KdTree(generator.standard_normal((3000, 8)), 40)
    points, reach = generator.standard_normal((50, 8)), generator.uniform(0, 6, 50)
    row, leaf = tree.leaves_within(points, reach)
    assert sorted(zip(row, leaf)) == sorted(zip(*np.nonzero(tree.distances(points) <= reach[:, None])))


def test_vectors_are_copied_only_for_busy_blocks(spark):
    """Twice the blocks and queries make twice the copies, not four times as many."""

    def copies(blocks: int) -> int:
        vectors = spark.range(blocks * 100).selectExpr("id AS vec_id", f"id % {blocks} AS block")
        asked = spark.range(blocks * 30).selectExpr("id AS query_id", f"id % {blocks} AS block")
        return neighbours.meeting(asked, vectors, 10)[1].count()

    assert copies(8) == 8 * 100 * 3 and copies(16) == 2 * copies(8)
    hot, vectors = spark.range(95).selectExpr("id AS query_id", "1L AS block"), spark.range(40).selectExpr("id AS vec_id", "id % 4 AS block")
    assert neighbours.meeting(hot, vectors, 10)[1].count() == 10 * 10
