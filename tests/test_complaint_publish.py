"""Search, backlog, signals, export and publishing of complaints, on small tables made up for the tests."""

from __future__ import annotations

import math
from datetime import date, datetime

from lakestrata.operators.search import ranked_search
from lakestrata.plans import complaint_reports as R
from lakestrata.plans.publish import PublishedSources
from lakestrata.session import run_folder
from lakestrata.sources.files import write_plain_lines


def _brute_force(texts, query, top):
    docs = {k: "".join(c.lower() if c.isalnum() else " " for c in t or "").split() for k, t in texts.items()}
    mean = sum(map(len, docs.values())) / len(docs)
    scores = {}
    for word in set(query.lower().split()):
        n = sum(word in d for d in docs.values())
        for k, d in docs.items():
            if f := d.count(word):
                scores[k] = scores.get(k, 0) + math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(d) / mean)
    return sorted(((k, round(s, 6)) for k, s in scores.items()), key=lambda x: (-x[1], x[0]))[:top]


def test_search_equals_brute_force(spark):
    texts = {1: "Pump leaks. The PUMP was new", 2: "leaks", 3: None, 4: "", 5: "valve-leaks, pump", 6: "Größe 12 über dem Ventil", 7: "leaks", 8: "word " * 5000 + "pump"}
    rows = spark.createDataFrame(list(texts.items()), "id BIGINT, text STRING")
    queries = {1: "pump leaks", 2: "größe 12", 3: "nothing", 4: "leaks pump leaks"}
    asked = spark.createDataFrame([*queries.items(), (5, None), (6, "?!")], "search_id BIGINT, text STRING")
    got = {}
    for r in ranked_search(rows, ["id"], ["text"], asked, top=3).orderBy("search_id", "place").collect():
        got.setdefault(r.search_id, []).append((r.id, r.score))
    assert got == {k: found for k, q in queries.items() if (found := _brute_force(texts, q, 3))}


def test_search_over_an_empty_table_finds_nothing(spark):
    rows = spark.createDataFrame([], "id BIGINT, text STRING")
    assert ranked_search(rows, ["id"], ["text"], spark.createDataFrame([(1, "pump")], "search_id BIGINT, text STRING")).count() == 0


def test_backlog_adds_up_and_closing_never_precedes_opening(spark):
    comp = spark.createDataFrame(
        [(1, 1, datetime(2024, 1, 31)), (2, 1, datetime(2024, 1, 1)), (3, 2, datetime(2024, 4, 1)), (4, 1, datetime(2024, 3, 2))], "complaint_id BIGINT, project_id INT, opened_at TIMESTAMP_NTZ"
    )
    notes = spark.createDataFrame([(1, "closure", datetime(2024, 3, 1)), (1, "closure", datetime(2024, 4, 1)), (4, "closure", datetime(2023, 1, 1)), (9, "closure", datetime(2024, 1, 1))], "complaint_id BIGINT, note_type STRING, created_at TIMESTAMP_NTZ")
    got = [tuple(r) for r in R.complaint_backlog(comp, notes).orderBy("project_id", "month").collect()]
    assert got == [
        (1, date(2024, 1, 1), 2, 0, 2, 16.0), (1, date(2024, 2, 1), 0, 0, 2, 45.0), (1, date(2024, 3, 1), 1, 2, 1, 91.0),
        (1, date(2024, 4, 1), 0, 0, 1, 121.0), (2, date(2024, 4, 1), 1, 0, 1, 30.0),
    ]


def test_signal_exactly_at_its_ratio_qualifies(spark):
    # product 1: 30 of 90 complaints name failure 7; the others: 40 of 240, so the ratio is exactly 2
    rows = [(1, 7)] * 30 + [(1, 8)] * 60 + [(2, 7)] * 40 + [(2, 8)] * 200 + [(None, 7), (1, None)]
    df = spark.createDataFrame(rows, "product_code BIGINT, failure_code BIGINT")
    assert [(r.product_code, r.failure_code, r.complaints) for r in R.complaint_signals(df).collect()] == [(1, 7, 30)]
    assert R.complaint_signals(df, least_ratio=2.001).count() == 0
    assert R.complaint_signals(df.where("product_code = 1")).count() == 0
    assert R.complaint_signals(df.limit(0)).count() == 0


def test_exported_files_hold_the_lines_as_they_are(spark):
    text = ' "a"|b\\\t#c\r\n '
    rows = spark.createDataFrame(
        [(1, 1, "Y", datetime(2024, 2, 3), None, "", text, text, "#x\\"), (2, 3, "Y", None, "p", "h", "o", None, "  "), (3, 1, "N", None, "p", "h", "o", "d", "r")],
        "record_id BIGINT, source_id INT, reportable STRING, opened_at TIMESTAMP_NTZ, product STRING, hazard STRING, outcome STRING, description STRING, resolution STRING",
    )
    path = run_folder(spark, "lines")
    write_plain_lines(R.reportable_fields(rows).select("fields.*").coalesce(1), path)
    plain = " ab\\ #c   "
    assert [r.value for r in spark.read.text(path).collect()] == [
        "record_id|source_id|opened|product|hazard|outcome|description|resolution", f"1|1|03-02-2024|||{plain}|{plain}|#x\\", "2|3||p|h|o||  ",
    ]


def test_a_source_is_published_whole_or_not_at_all(spark):
    published = PublishedSources(spark, run_folder(spark, "published"))
    ids = spark.createDataFrame([(s, i) for s in (1, 2, 3, 4) for i in (1, 2)] + [(1, 1)], "source_id INT, record_id BIGINT")
    old = spark.createDataFrame([(2, 1, "old")], "source_id INT, record_id BIGINT, text STRING")
    published.source(2).write(old)
    # source 2 lacks a row, source 3 has one twice, source 4 has one too many
    rows = [(1, 1), (1, 2), (2, 1), (3, 1), (3, 2), (3, 2), (4, 1), (4, 2), (4, 3)]
    staged = spark.createDataFrame([(*r, "new") for r in rows], "source_id INT, record_id BIGINT, text STRING")
    expected = [(1, 2, 2, 0, "Success", 2), (2, 2, 1, 1, "Failed", 1), (3, 2, 3, 0, "Failed", 0), (4, 2, 3, 0, "Failed", 0)]
    for run_id in ("a", "b"):
        assert [tuple(r) for r in published.publish(staged, ids, run_id).orderBy("source_id").collect()] == expected
    assert [r.text for r in published.source(2).read().collect()] == ["old"]
    assert spark.read.parquet(f"{published.root}/verdicts").count() == 8
