"""Periodic runs, spelling variants and sequence packing against brute force, on made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from splitscope.llm import byte_pairs, periodic_runs, sequence_packing, spelling_variants

SCHEMA = "doc_id long, text string, runs string, length int, word string"


def table(spark, texts):
    rows = [(None if i % 11 == 5 else i, t, "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def all_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 3 * period) and end > start:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repeating_texts() -> list[str | None]:
    """Made-up texts of few words, some of which repeat parts of themselves."""
    rng = random.Random(8)
    texts: list[str | None] = [None, "", " \n\t", "one", "a " * 30, "a\n" * 23 + "a", "a " * 23, "A a " * 40, "é ü " * 12 + "é", "\x00 " * 25]
    for _ in range(150):
        words = [rng.choice("abcd" if rng.random() < 0.5 else "ab") for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            unit = [rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(rng.randint(1, 40))]
            again = unit * rng.randint(2, 6)
            words += again[: rng.randint(1, len(again))] + [rng.choice("abc")] * rng.randint(0, 30)
        texts.append("".join(w + rng.choice([" ", "\n", " \t "]) for w in words))
    return texts


@pytest.mark.parametrize("least", [24, 6])
def test_runs_of_words(spark, least):
    texts = repeating_texts()
    expected = Counter()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = all_runs(words, least)
        dropped = {k for s, n, p in found for k in range(s + p, s + n)}
        expected[None if i % 11 == 5 else i, str(found), " ".join(w for k, w in enumerate(words) if k not in dropped)] += 1
    got = periodic_runs.without_repetitions(table(spark, texts), least=least).collect()
    assert Counter((r.doc_id, str([tuple(x) for x in r.runs]), r.text) for r in got) == expected
    assert sum(len(r.runs) for r in got) > 50  # the texts do repeat


def test_equal_hashes_do_not_make_a_run():
    values = np.array([1, 2, 3] * 9 + [9] + [1, 2, 3] * 9, np.uint64)
    assert list(periodic_runs.agreeing(values, 0, 55, 3, 24)) == [(0, 27, 3), (28, 27, 3)]


def test_summary_of_runs(spark):
    # Both runs hold their period four times; the earlier one counts.
    text = " ".join(["a b c d e f g h".split()[k % 8] for k in range(32)] + ["z"] + ["i j k l m n".split()[k % 6] for k in range(24)])
    found = periodic_runs.run_summary(periodic_runs.without_repetitions(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")))
    rows = {r.doc_id: r for r in found.collect()}
    assert tuple(rows[1])[:6] == (1, 2, 0, 32, 8, 4000)
    assert tuple(rows[2])[:6] == (2, 0, None, None, None, None)
    assert rows[2].runs_sha256 == rows[2].collapsed_sha256 is not None


def test_periodic_runs_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert periodic_runs.run_summary(periodic_runs.without_repetitions(empty)).count() == 0
    assert spelling_variants.spelling_variants(spelling_variants.text_words(empty)).count() == 0
    pieces = sequence_packing.token_pieces(empty, byte_pairs.vocabulary_text())
    assert sequence_packing.packed(pieces).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_spelling_variants(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("aabé") for _ in range(rng.randint(3, 7))): rng.choice([1, 2, 3, 9, 10, 50, 250]) for _ in range(300)}
    words |= {"aaaa": 2, "Aaaa": 30, "ÉÀ": 10, "éà": 3}
    spoken = [w for w, n in words.items() for _ in range(n)]
    rng.shuffle(spoken)
    texts = [None, "", "1 2 3", *(rng.choice([" ", "-", "1"]).join(spoken[k::40]) for k in range(40))]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in spoken)
    known = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    best = {w: min(vs, key=lambda v: (-known[v], v)) if vs else None for w, vs in near.items()}
    form = {w: v if v and known[v] >= 3 * known[w] else None for w, v in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}
    got = spelling_variants.spelling_variants(spelling_variants.text_words(table(spark, texts)), letters=4, uses=2, times=3)
    assert {tuple(r) for r in got.collect()} == expected
    assert any(form[w] and root(w) != form[w] for w in known)


def test_packed_sequences_hold_all_tokens(spark):
    rng = random.Random(2)
    texts = [None, "", "<|endoftext|> x", " " * 1_200_000 + "x", *(" ".join(rng.choice(["word", "Ünï", "12", "\n\n"]) for _ in range(rng.randint(1, 90))) for _ in range(400))]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = sequence_packing.token_pieces(table(spark, texts), byte_pairs.vocabulary_text(path), capacity=64).cache()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts) if i % 11 != 5}
    rows = sequence_packing.packed(pieces, capacity=64, share=10**6).collect()
    assert len(rows) == pieces.count()
    for i, tokens in ids.items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(tokens) // 64)))
        assert [n for r in own for n in np.frombuffer(r.ids, "<u4").tolist()] == tokens
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert all(r.length == 64 for r in own[1:])
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        placed.sort()
        assert [a for a, _ in placed] == [0, *np.cumsum([n for _, n in placed])[:-1]]
        assert sum(n for _, n in placed) <= 64
    least = -(-sum(r.length for r in rows) // 64)
    assert len(sequences) <= 1.03 * least


def test_pieces_without_length_get_no_place(spark):
    pieces = spark.createDataFrame([("a", 5), ("a", 5), ("b", 0), (None, None)], "name string, length int")
    rows = sorted((tuple(r) for r in sequence_packing.packed(pieces, capacity=10).collect()), key=str)
    assert [r[1:2] + r[3:] for r in rows] == [(5, 0), (5, 5), (0, None), (None, None)]
    with pytest.raises(ValueError, match="twice"):
        sequence_packing.packed(pieces.withColumnRenamed("name", "offset"))
