"""Redaction, flags, fingerprints and chat text on small invented strings.

Every phone number, address and name below is made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from lakestrata.functions.text import hash_key, labelled_concat, normalize_flag, redact
from lakestrata.plans import chat


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("o")).collect()[0].o


def test_redaction_masks_phones_emails_and_titled_names(spark):
    text = "Call +31 (020) 555-1234 or +4915112345678, mail jo.doe@example.org; Dr. Smith and Frau Meier saw Mr.Jones."
    out = one(spark, redact, text)
    assert out == "Call {{PHONE}} or {{PHONE}}, mail {{EMAIL}}; {{NAME}} and {{NAME}} saw {{NAME}}."


def test_redaction_order_and_pass_through(spark):
    assert one(spark, redact, None) is None
    # Untitled names and local numbers pass through.
    assert one(spark, redact, "Anna called 555-1234") == "Anna called 555-1234"
    # Phones are masked first, so a "+12" inside an address splits it.
    assert one(spark, redact, "a+12@x.com") == "a{{PHONE}}@x.com"
    # A word is ASCII letters, digits or underscore: with none after "Prof. Dr.", the
    # shorter title "Prof." takes "Dr" as its word.
    assert one(spark, redact, "Prof. Dr. Émile") == "{{NAME}}. Émile"
    assert one(spark, redact, "Dr. Émile") == "Dr. Émile"
    assert one(spark, redact, "Fräulein Weber") == "{{NAME}}"
    assert one(spark, redact, "Miss  Jones") == "Miss  Jones"


def test_flags(spark):
    cases = {"Yes": "Y", " YES ": "Y", "no ": "N", "nO": "N", "Y": None, "N": None, "": None, "unknown": None, None: None}
    for raw, want in cases.items():
        assert one(spark, normalize_flag, raw) == want


def test_hash_key_skips_nulls_by_default(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, "x", None)], "a int, b string, c string")
    h = [r.h for r in df.select(hash_key([F.col("a"), F.col("b"), F.col("c")]).alias("h")).collect()]
    assert h[0] == h[1]
    marked = [r.h for r in df.select(hash_key([F.col("a"), F.col("b"), F.col("c")], null_marker="\\N").alias("h")).collect()]
    assert marked[0] != marked[1]
    import hashlib

    assert h[0] == hashlib.md5(b"1||x").hexdigest()


def test_labelled_concat_writes_null_bodies_as_a_space(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    out = df.select(labelled_concat([("X", F.col("x")), ("Y", F.col("y"))]).alias("o")).collect()[0].o
    assert out == "X:\na\nY:\n "


def test_render_tokenize_and_extract(spark):
    # An invented conversation turn pair.
    rec = spark.createDataFrame([(1, 1, "t", "Be brief.", "hi  there", "Hello!")], chat.RECORD_SCHEMA)
    r = chat.render_chat(rec).collect()[0]
    assert r.text == "<|system|>\nBe brief.</s>\n<|user|>\nhi  there</s>\n<|assistant|>\nHello!</s>"
    assert r.prompt == "<|system|>\nBe brief.</s>\n<|user|>\nhi  there</s>\n<|assistant|>\n"
    t = chat.tokenize_fixed(chat.render_chat(rec), length=4).collect()[0]
    assert t.tokens == ["<|system|>", "Be", "brief.</s>", "<|user|>"] and t.mask == [1, 1, 1, 1] and t.n_tokens == 8
    t = chat.tokenize_fixed(chat.render_chat(rec), length=10).collect()[0]
    assert t.tokens[-2:] == ["<pad>", "<pad>"] and t.mask == [1] * 8 + [0, 0]
    df = spark.createDataFrame([(r.text, r.prompt), ("prompt text\n reply ", "prompt text"), (None, "p")], "text string, prompt string")
    got = [x.o for x in df.select(chat.extract_reply(F.col("text"), F.col("prompt")).alias("o")).collect()]
    assert got == ["Hello!</s>", "reply", None]


def test_caller_tokenizer_runs_on_executors(spark):
    rec = spark.createDataFrame([(1, 1, "a-b-c")], "conv_id long, turn long, text string")
    t = chat.tokenize_fixed(rec, length=2, tokenizer=lambda s: s.split("-")).collect()[0]
    assert t.tokens == ["a", "b"] and t.n_tokens == 3


def test_blank_inputs_are_skipped(spark):
    conv = spark.createDataFrame(
        [(1, 1, "user", "  \n"), (1, 2, "assistant", "x"), (2, 1, "user", "q"), (2, 2, "assistant", "a"), (3, 1, "user", "u")],
        "conv_id long, turn long, role string, text string",
    )
    out = chat.instruction_records(conv, "2026-12-01T00:00:00").collect()
    assert [(r.conv_id, r.input, r.output) for r in out] == [(2, "q", "a")]
