"""Core operators against plain-Python models on generated rows (NULLs, ties, repeats)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakestrata.operators.dedupe import latest_per_key
from lakestrata.operators.merge import merge_upsert
from lakestrata.operators.replay import replay_upserts

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

small = st.one_of(st.none(), st.integers(0, 3))


def sort_key(t):
    return tuple((v is None, v if v is not None else 0) for v in t)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), small, small), max_size=25))
def test_latest_per_key_matches_a_python_model(spark, rows):
    df = spark.createDataFrame(rows, "k int, o int, v int")
    got = sorted((tuple(r) for r in latest_per_key(df, ["k"], ["o"]).collect()), key=sort_key)
    best = {}
    for k, o, v in rows:
        # Struct ordering: NULL lowest, then by value; the rest of the row breaks ties.
        cand = (o is not None, o or 0, v is not None, v or 0)
        if k not in best or cand > best[k][0]:
            best[k] = (cand, (k, o, v))
    assert got == sorted((r for _, r in best.values()), key=sort_key)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(0, 9)), max_size=10),
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), small), max_size=10, unique_by=lambda r: r[0]),
)
def test_upsert_matches_a_python_model(spark, target, batch):
    tgt = spark.createDataFrame([(k, v) for k, v in {k: v for k, v in target}.items()], "k int, v int")
    src = spark.createDataFrame(batch, "k int, v int")
    got = sorted((tuple(r) for r in merge_upsert(tgt, src, ["k"]).collect()), key=sort_key)
    model = {k: v for k, v in target}
    nulls = []
    for k, v in batch:
        if k is None:
            nulls.append((None, v))
        else:
            model[k] = v
    assert got == sorted([*model.items(), *nulls], key=sort_key)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2), st.integers(0, 3)), max_size=30))
def test_replay_matches_drop_by_drop_upserts(spark, rows):
    # rows: (drop number, key, value); repeats inside a drop keep the least value.
    base = dt.date(2026, 3, 1)
    data = [(base + dt.timedelta(days=7 * d), k, v) for d, k, v in rows]
    df = spark.createDataFrame(data, "file_date date, k int, v int")
    got = sorted(tuple(r) for r in replay_upserts(df, ["k"], on_conflict="keep_one").select("k", "v", "file_date").collect())
    state = {}
    for d in sorted({r[0] for r in data}):
        per_key = {}
        for fd, k, v in data:
            if fd == d:
                per_key[k] = min(v, per_key.get(k, v))
        for k, v in per_key.items():
            state[k] = (v, d)
    assert got == sorted((k, v, d) for k, (v, d) in state.items())


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 5), small), max_size=8, unique_by=lambda r: r[0]),
    st.lists(st.tuples(st.integers(0, 7), small), max_size=8, unique_by=lambda r: r[0]),
)
def test_type2_laws(spark, start, batch):
    from pyspark.sql import functions as F

    from lakestrata.operators.merge import scd2_apply, scd2_start

    t0, t1, t2 = (F.to_timestamp(F.lit(f"2026-0{m}-01")) for m in (1, 2, 3))
    target = scd2_start(spark.createDataFrame(start, "k int, v int"), t0)
    src = spark.createDataFrame(batch, "k int, v int")
    once = scd2_apply(target, src, ["k"], ["v"], t1)
    rows = once.collect()
    active = [r.k for r in rows if r.active_status == "Y"]
    assert len(active) == len(set(active)) == len({k for k, _ in start} | {k for k, _ in batch})
    for k in set(active):
        periods = sorted((r.start_date, r.end_date) for r in rows if r.k == k)
        assert all(a[1] <= b[0] for a, b in zip(periods, periods[1:]))
    current = {r.k: r.v for r in rows if r.active_status == "Y"}
    expected = {**dict(start), **dict(batch)}
    assert current == expected
    assert scd2_apply(once, src, ["k"], ["v"], t2).count() == len(rows)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), max_size=6, unique_by=lambda r: r[0]),
    st.lists(st.tuples(st.integers(0, 7), st.integers(0, 3)), max_size=6, unique_by=lambda r: r[0]),
    st.integers(0, 7),
)
def test_history_states_match_a_python_model(spark, start, batch, delete_from):
    from pyspark.sql import functions as F

    from lakestrata.operators import history as H

    schema = "k int, v int"
    h0 = H.seed_history(spark.createDataFrame(start, schema), "2026-01-01 00:00:00")
    h1 = h0.unionByName(H.record_upsert(h0, spark.createDataFrame(batch, schema), ["k"], 1, "2026-01-02 00:00:00"))
    h2 = h1.unionByName(H.record_delete(h1, ["k"], F.col("k") >= delete_from, 2, "2026-01-03 00:00:00"))
    s0 = dict(start)
    s1 = {**s0, **dict(batch)}
    s2 = {k: v for k, v in s1.items() if k < delete_from}
    for b, model in ((0, s0), (1, s1), (2, s2)):
        assert dict(tuple(r) for r in H.state_at(h2, ["k"], b).collect()) == model
    restored = h2.unionByName(H.restore_state(h2, ["k"], 0, 3, "2026-01-04 00:00:00"))
    assert dict(tuple(r) for r in H.state_at(restored, ["k"]).collect()) == s0


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 3), small), max_size=12),
    st.lists(st.tuples(st.integers(0, 3), small), max_size=12),
    st.booleans(),
)
def test_row_differences_match_counters(spark, source, target, multiset):
    from collections import Counter

    from lakestrata.operators.reconcile import row_differences

    s = spark.createDataFrame(source, "a int, b int")
    t = spark.createDataFrame(target, "a int, b int")
    got = sorted(((r.side, r.a, r.b, r.copies) for r in row_differences(s, t, multiset=multiset).collect()), key=str)
    cs, ct = Counter(source), Counter(target)
    want = []
    for row in set(cs) | set(ct):
        ns, nt = cs[row], ct[row]
        if (ns > nt) if multiset else (ns > 0 and nt == 0):
            want.append(("source_only", *row, ns))
        elif (nt > ns) if multiset else (nt > 0 and ns == 0):
            want.append(("target_only", *row, nt))
    assert got == sorted(want, key=str)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 5), small), max_size=15),
    st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), st.sampled_from(["a", "b", " c"]))), max_size=10),
)
def test_decoding_never_drops_or_repeats_rows(spark, facts, code_rows):
    from lakestrata.operators.decode import decode_codes

    df = spark.createDataFrame([(i, c1, c2) for i, (c1, c2) in enumerate(facts)], "id int, c1 int, c2 int")
    codes = spark.createDataFrame(code_rows, "code_id int, name string")
    out = {r.id: (r.l1, r.l2) for r in decode_codes(df, codes, {"l1": "c1", "l2": "c2"}).collect()}
    assert sorted(out) == list(range(len(facts)))
    names = {}
    for k, n in code_rows:
        if n is not None:
            names[k] = min(n, names.get(k, n))
    for i, (c1, c2) in enumerate(facts):
        assert out[i] == (names.get(c1), names.get(c2))


# Made-up fragments for generated test texts (numbers, addresses and titled names).
FRAGMENTS = ["+31 ", "+4915", "123", "-456", "(020) ", "a.b@x.org", "@", ".", "Dr.", "Prof. Dr. ", "Mr./Ms.", "Frau ",
             "Fräulein ", "Smith", "é", " ", "\n", "_x9", "Miss  ", "mail", "+"]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1, max_size=8))
def test_redaction_matches_python_re_with_ascii_classes(spark, texts):
    import re

    from pyspark.sql import functions as F

    from lakestrata.functions.text import EMAIL_PATTERN, NAME_TITLES_OPTIONAL_SPACE, NAME_TITLES_SPACE, PHONE_PATTERNS, redact

    def esc(t):
        return re.escape(t)

    name = f"(?:{'|'.join(map(esc, NAME_TITLES_OPTIONAL_SPACE))})\\s?\\w+|(?:{'|'.join(map(esc, NAME_TITLES_SPACE))})\\s\\w+"

    def model(s):
        s = re.sub("|".join(PHONE_PATTERNS), "{{PHONE}}", s, flags=re.ASCII)
        s = re.sub(EMAIL_PATTERN, "{{EMAIL}}", s, flags=re.ASCII)
        return re.sub(name, "{{NAME}}", s, flags=re.ASCII)

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.o for r in df.select(redact(F.col("t")).alias("o")).collect()]
    assert got == [model(t) for t in texts]
