"""Merge replay, tokenizer alignment and the Merkle manifest against plain versions on small rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakestrata.llm import merge_replay, merkle, queries, token_alignment

TEXTS = [
    None, "", " ", "  ", "\n", "the", "the", "The cat's  mat.\n\tIt  isn't 12345 ½!! ", " lead", "trail  x", "<|endoftext|> <s> </s> <unk> <0x41>",
    "a▁b is spelled otherwise", "▁", "日本 語の 文章。 हिन्दी 😀😀 é é", "null\0byte \x1c\x1f \x85", "word " * 3000, "x" * 5000, "ab" * 3000 + " " * 50, "aaaa aaa aa a",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i or None, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_replayed_merges_equal_the_tokenizer():
    own = merge_replay.vocabulary(merge_replay.ranks_path())
    plain = tiktoken.Encoding("own", pat_str=merge_replay.PATTERN, mergeable_ranks=own.rank, special_tokens={})
    rng = random.Random(1)
    drawn = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 200))) for letters in ("ab", "the ing", "aeiou nrst\n 12 '", "éß日本 語x  \t") for _ in range(200)]
    texts = [t or "" for t in TEXTS] + drawn
    found = own.encode(texts)
    assert [x.tolist() for x in found] == [plain.encode_ordinary(t) for t in texts]
    assert [own.decode(x).decode() for x in found] == texts


def test_a_merge_that_leads_to_a_lower_rank_goes_on_there(tmp_path):
    # "bcd" has a lower rank than "cd", from which it can be made only after "cd" was
    import base64

    pieces = [bytes([b]) for b in range(256)] + [b"bcd", b"cd", b"ab", b"bcdb", b"dcd"]
    (tmp_path / "ranks").write_text("".join(f"{base64.b64encode(p).decode()} {i}\n" for i, p in enumerate(pieces)))
    own = merge_replay.MergeReplay(str(tmp_path / "ranks"))
    plain = tiktoken.Encoding("own", pat_str=merge_replay.PATTERN, mergeable_ranks=own.rank, special_tokens={})
    texts = ["".join(random.Random(i).choices("abcd", k=40)) for i in range(300)]
    assert [x.tolist() for x in own.encode(texts)] == [plain.encode_ordinary(t) for t in texts]


def _aligned(texts: list[str | None]) -> list[tuple]:
    """n_a, n_b, n_groups, n_links, n_best, count_sum and digest of each text, by whole texts and plain loops."""
    a_path, b_path = token_alignment.tokenizer_paths()
    a, b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    hidden = {chr(256 + n): c for n, c in enumerate([*range(33), *range(127, 161), 173])}
    spell_a = lambda i: bytes(hidden.get(c, ord(c) & 255) for c in a.id_to_token(i))
    spell_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for t in texts:
        ids = (a.encode(" " + t, add_special_tokens=False).ids, b.encode(t)) if t else ([], [])
        if not t or any(b"".join(map(spell, x)) != f" {t}".encode() for spell, x in zip((spell_a, spell_b), ids)):
            found.append(None)
            continue
        ends = [np.cumsum([len(spell(i)) for i in x]).tolist() for spell, x in zip((spell_a, spell_b), ids)]
        links, groups, i, j = [], [([], [])], 0, 0
        while i < len(ids[0]):
            links.append((ids[0][i], ids[1][j]))
            end_a, end_b = ends[0][i], ends[1][j]
            if end_a <= end_b:
                groups[-1][0].append(ids[0][i])
                i += 1
            if end_b <= end_a:
                groups[-1][1].append(ids[1][j])
                j += 1
            if end_a == end_b:
                groups.append(([], []))
        found.append((ids, links, groups[:-1]))
    count = Counter(link for f in found if f for link in f[1])
    highest: dict[int, int] = {}
    for (_, y), n in count.items():
        highest[y] = max(highest.get(y, 0), n)
    out = []
    for f in found:
        if not f:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        (x, y), links, groups = f
        text = ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups)
        out.append((len(x), len(y), len(groups), len(links), sum(count[k] == highest[k[1]] for k in links), sum(count[k] for k in links), hashlib.sha256(text.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("sizes", [{}, {"block_links": 50, "fan_in": 2, "scored_bytes": 100}])
def test_alignment_equals_plain_loops(odd, sizes):
    found = token_alignment.aligned_documents(odd, *token_alignment.tokenizer_paths(), **sizes).collect()
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r[c] for c in columns) for r in sorted(found, key=lambda r: r.doc_id or 0)] == _aligned(TEXTS)


def test_alignment_of_the_corpus(spark, root):
    found = queries.tokenizer_links(spark, root).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert [tuple(r)[1:] for r in sorted(found)] == [(*w[:4], *w[4:]) for w in _aligned([texts[i] for i in sorted(texts)])]


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_proofs(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of each leaf from the lowest up."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            proof += nodes[i ^ 1 : (i ^ 1) + 1]
        at = [i // 2 for i in at]
        nodes = [_digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [[1], [2, 1], [3, 1, 7, 2], [2500, 1, 1024, 5, 33]])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(g or None, i or None, f"{g}-{i}", "clash") for g, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(random.Random(3).sample(rows, len(rows)), "g int, i int, t string, root string")
    leaves = docs.withColumn("leaf", merkle.row_digest(["g", "i", "t"]))
    proven = merkle.with_proofs(leaves, "g", "i")
    assert sorted(proven.columns) == sorted(["g", "i", "t", "leaf", "subroot", "root", "proof"])
    found = {r.t: r for r in proven.select("t", "leaf", "subroot", "root", merkle.siblings(F.col("proof")).alias("up"), merkle.folded_root(F.col("leaf"), F.col("proof")).alias("own"), merkle.folded_root(F.sha2("leaf", 256), F.col("proof")).alias("other")).collect()}
    value = lambda v: "-" if v is None else f"{len(str(v))}:{v}"
    # groups and rows are numbered in the order of their keys as text or number, NULL first
    trees = [_plain_proofs([_digest(value(g or None), value(i or None), value(f"{g}-{i}")) for i in range(n)]) for g, n in enumerate(sizes)]
    root, upper = _plain_proofs([subroot for subroot, _ in trees])
    assert len(found) == len(rows)
    for g, (subroot, proofs) in enumerate(trees):
        for i, proof in enumerate(proofs):
            r = found[f"{g}-{i}"]
            assert (r.subroot, r.root, r.up, r.own) == (subroot, root, proof + upper[g], root) and r.other != root


def test_tampered_documents_fail(spark, root):
    rows = queries.tamper_check(spark, root).collect()
    import zlib

    assert [r.verified for r in rows] == [zlib.crc32(str(r.doc_id).encode()) % 7 != 0 for r in rows]
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count() and len({r.root for r in rows}) == 1


def test_no_rows(odd):
    none = odd.limit(0)
    assert token_alignment.aligned_documents(none, *token_alignment.tokenizer_paths()).count() == 0
    assert merkle.with_proofs(none.withColumn("leaf", F.lit("")), "ids", "doc_id").count() == 0
