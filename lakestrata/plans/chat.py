"""Instruction records from conversations: pairs, chat rendering, fixed-length tokens, replies.

Pairs are found with an equi-join of each user turn to the turn right after it, so no
conversation is ever gathered into one task. Rendering and whitespace tokenizing are
built-in expressions; a caller's own tokenizer runs in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..sources.tables import list_files

DEFAULT_INSTRUCTION = "Rewrite the following message to be more professional and less verbose."

# Chat markers of the rendered format: role tags and the end-of-turn marker.
SYSTEM_TAG = "<|system|>"
USER_TAG = "<|user|>"
ASSISTANT_TAG = "<|assistant|>"
END_TAG = "</s>"
PAD_TOKEN = "<pad>"

RECORD_SCHEMA = "conv_id BIGINT, turn BIGINT, timestamp STRING, instruction STRING, input STRING, output STRING"

_WS = r"[ \t\n\x0B\f\r]"


def answer_pairs(conversations: DataFrame) -> DataFrame:
    """Each user turn with the assistant turn directly after it (same conversation, turn + 1)."""
    u = conversations.where(F.col("role") == "user").select("conv_id", "turn", F.col("text").alias("input"))
    a = conversations.where(F.col("role") == "assistant").select(
        "conv_id", (F.col("turn") - 1).alias("turn"), F.col("text").alias("output")
    )
    return u.join(a, ["conv_id", "turn"])


def instruction_records(conversations: DataFrame, at: str, instruction: str = DEFAULT_INSTRUCTION) -> DataFrame:
    """Records of timestamp (ISO-8601 text), instruction, input and output; blank inputs skipped."""
    pairs = answer_pairs(conversations)
    pairs = pairs.where(F.col("input").isNotNull() & (F.regexp_replace(F.col("input"), f"{_WS}+", "") != ""))
    return pairs.select(
        "conv_id", "turn", F.lit(at).alias("timestamp"), F.lit(instruction).alias("instruction"), "input", "output"
    )


def append_records(records: DataFrame, path: str) -> None:
    """Append records to a JSON-lines folder."""
    records.write.mode("append").json(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records from a JSON-lines folder; an absent or empty folder gives no rows."""
    if not list_files(spark, path):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).json(path)


def render_text(instruction: Column, user: Column, assistant: Column | None = None) -> Column:
    """Chat text with role markers; without ``assistant`` a prompt ending at the assistant marker."""
    parts = [
        F.lit(f"{SYSTEM_TAG}\n"), instruction, F.lit(f"{END_TAG}\n{USER_TAG}\n"), user, F.lit(f"{END_TAG}\n{ASSISTANT_TAG}\n"),
    ]
    if assistant is not None:
        parts += [assistant, F.lit(END_TAG)]
    return F.concat(*parts)


def render_chat(records: DataFrame) -> DataFrame:
    i, u, a = F.col("instruction"), F.col("input"), F.col("output")
    return records.select("conv_id", "turn", render_text(i, u, a).alias("text"), render_text(i, u).alias("prompt"))


def _fixed(tokens: Column, length: int) -> tuple[Column, Column, Column]:
    n = F.size(tokens)
    kept = F.slice(tokens, 1, length)
    pad = F.greatest(F.lit(length) - F.size(kept), F.lit(0))
    fixed = F.concat(kept, F.array_repeat(F.lit(PAD_TOKEN), pad))
    mask = F.concat(F.array_repeat(F.lit(1), F.size(kept)), F.array_repeat(F.lit(0), pad))
    return fixed, mask, n


def tokenize_fixed(
    df: DataFrame,
    text_col: str = "text",
    length: int = 512,
    tokenizer: Callable[[str], list[str]] | None = None,
    keep: tuple[str, ...] = ("conv_id", "turn"),
) -> DataFrame:
    """Tokens truncated or padded to ``length`` with a 1/0 attention mask and the real count.

    With no ``tokenizer`` text is split on runs of white space (a JVM expression). A
    caller's tokenizer is applied per Arrow batch in a pandas UDF on the executors.
    """
    if tokenizer is None:
        tokens = F.filter(F.split(F.col(text_col), f"{_WS}+"), lambda x: x != "")
    else:
        @pandas_udf("array<string>")
        def _tok(s: pd.Series) -> pd.Series:
            return s.map(lambda v: None if v is None else list(tokenizer(v)))

        tokens = _tok(F.col(text_col))
    fixed, mask, n = _fixed(tokens, length)
    return df.select(*keep, fixed.alias("tokens"), mask.alias("mask"), n.cast("int").alias("n_tokens"))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def extract_reply(text: Column, prompt: Column | None = None) -> Column:
    """Text after the last assistant marker, white space stripped; without a marker, the
    text with the prompt's first occurrence removed, then stripped."""
    after = F.substring_index(text, ASSISTANT_TAG, -1)
    if prompt is None:
        no_marker = text
    else:
        pos = F.position(prompt, text)
        no_marker = F.when(
            prompt.isNotNull() & (pos > 0),
            F.concat(text.substr(F.lit(1), pos - 1), text.substr(pos + F.length(prompt), F.length(text) + 1)),
        ).otherwise(text)
    return F.when(text.isNull(), F.lit(None)).when(F.position(F.lit(ASSISTANT_TAG), text) > 0, _strip(after)).otherwise(_strip(no_marker))
