"""Corpus operators against brute force, exact round trips and held-out labels, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from splitscope.llm import (
    byte_pairs,
    chat_format,
    exact_copies,
    language_model,
    near_copies,
    quality_rules,
    repeated_passages,
    source_mix,
    toxic_spans,
    vector_graph,
)
from splitscope.llm.components import components
from splitscope.llm.set_signatures import Signatures

SCHEMA = "doc_id long, text string, source string, size int, id string"


def made_up_texts() -> list[str | None]:
    """Random words with exact copies, near copies, shared passages, odd and empty texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioustrné") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = text(120), text(30)
    near = [" ".join(w if rng.random() > 0.01 else "edited" for w in base.split()) for _ in range(12)]
    mixed = [f"{text(20)} {passage} {text(20)}" for _ in range(10)]
    odd = [None, "", " \n\t ", "one", "One", "two words", "\x00", "<|endoftext|> x", "a" * 300, base.upper(), base + " \n", base.replace(" ", "  ")]
    return [base, *near, *mixed, *odd, *(text(rng.randint(1, 200)) for _ in range(40))]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("options", [{}, {"id_bits": 4, "shortest": 3, "longest": 20}])
def test_exact_copies(docs, texts, options):
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts.items()}
    for r in exact_copies.exact_copies(docs, **options).collect():
        group = [i for i in bare if bare[i] == bare[r.doc_id]]
        keep = min(group, key=lambda i: (-len(texts[i] or ""), i))
        digest = hashlib.sha256(bare[r.doc_id].encode()).hexdigest()
        assert tuple(r) == (r.doc_id, keep, len(group), keep == r.doc_id, digest)


def test_exact_copies_with_null_and_repeated_ids(spark):
    rows = [(None, "same text"), (7, "same text"), (3, "same text"), (3, "same text"), (None, "other"), (None, "other"), (9, "alone"), (None, "single")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {(r.doc_id, r.keep_id, r.kept) for r in exact_copies.exact_copies(table).where("group_size = 4").collect()}
    assert kept == {(None, 3, False), (7, 3, False), (3, 3, True)}
    left = [tuple(r) for r in exact_copies.without_copies(table).collect()]
    assert sorted(left, key=str) == sorted([(3, "same text"), (None, "other"), (9, "alone"), (None, "single")], key=str)


@pytest.mark.parametrize("percent", [30, 50, 70, 80, 90])
def test_similar_sets_of_any_sizes_share_a_signature(percent):
    elements = np.random.default_rng(4).integers(0, 2**63, 3000).astype(np.uint64)
    signatures = Signatures(percent)
    for n in (1, 5, 9, 12, 30, 100, 800):
        larger = elements[: 100 * n // percent]
        assert np.intersect1d(signatures.of(elements[:n]), signatures.of(larger)).size


def test_a_signature_links_its_ids_across_tasks(spark):
    signed = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -5, id % 40) as signature", "cast(null as long) as other")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.node: r.component for r in components(near_copies.sharing(signed)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    first = {}
    for k in range(3000):
        first.setdefault(-5 if k % 3 == 0 else k % 40, k)
    assert found == {k: first[-5 if k % 3 == 0 else k % 40] for k in range(3000)}


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 10**6), (5, 80, 300), (3, 60, 10**6)])
def test_near_copies_lose_no_link(docs, texts, size, percent, block):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = near_copies.near_copies(docs, size=size, percent=percent, block_shingles=block).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("share", [0.3, 1.0])
def test_only_texts_with_too_many_words_of_their_own_leave_the_search(spark, share):
    shared = [f"w{k}" for k in range(400)]
    own = {0: 0, 1: 80, 2: 100, 3: 101, 4: 400}  # words that no other text has, beside the 400 shared ones
    rows = [(i, " ".join(shared + [f"own{i}x{k}" for k in range(n)])) for i, n in own.items()]
    rows += [(5, " ".join(f"alone{k}" for k in range(400))), (6, "")]
    texts = spark.createDataFrame(rows, "id long, text string").repartition(3)
    sizes = near_copies.described(texts, 1).where("n_shingles > 0")
    kept = {r.id for r in near_copies.with_company(texts, sizes, 1, 80, share).collect()}
    assert kept == {0, 1, 2} if share == 1 else {0, 1, 2} <= kept <= {0, 1, 2, 3, 4}


@pytest.mark.parametrize("common", [repeated_passages.COMMON, 5, 1])
def test_repeated_passages(docs, texts, common):
    seen: set[bytes] = set()
    expected = {}
    for i, t in sorted(texts.items()):
        letters = (t or "").encode()
        gone = np.zeros(len(letters), bool)
        own = [letters[k : k + 50] for k in range(len(letters) - 49)]
        for k, string in enumerate(own):
            if string in seen:
                gone[k : k + 50] = True
        seen.update(own)
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected[i] = (len(letters), int(gone.sum()), spans, np.frombuffer(letters, np.uint8)[~gone].tobytes())
    got = repeated_passages.repeated_passages(docs, shard_bytes=3000, common=common).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected


def test_a_passage_of_many_documents_spreads_over_the_shards(spark):
    rng = random.Random(2)
    noise = lambda: "".join(rng.choice("abcdefghij ") for _ in range(60))
    passage = noise() + noise()
    rows = spark.createDataFrame([(k, noise() + passage + noise()) for k in range(2000)], "id long, text string").coalesce(1)
    common = repeated_passages.common_anchors(rows, 0, 50, common=500)
    pieces = repeated_passages.dealt_pieces(rows, 16, 50, common=common).where("letters is not null").collect()
    opened = zstandard.ZstdDecompressor().decompress
    sizes = Counter()
    for r in pieces:
        sizes[r.shard] += len(opened(bytes(r.ids))) // 8
    assert len(common) and max(sizes.values()) < 1.5 * sum(sizes.values()) / 16


def test_repeated_passages_beside_a_row_without_id(spark):
    text = " ".join(f"word{k}" for k in range(30))
    rows = spark.createDataFrame([(5, text), (None, text), (2**60 + 1, text)], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.n_removed for r in repeated_passages.repeated_passages(rows).collect()}
    assert got == {5: 0, None: 0, 2**60 + 1: len(text)}


def test_byte_pairs_equal_the_merges(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    merged = Tokenizer.from_file(path)
    vocabulary = byte_pairs.vocabulary_text(path)
    for r in byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary).collect():
        ids = merged.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.token_ids, r.decoded) == (ids, merged.decode(ids, skip_special_tokens=False))


def test_source_mix_meets_its_targets(docs, texts):
    rows = source_mix.source_mix(docs, cap=3.0).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, source_mix.source_mix(docs, cap=3.0).collect()))
    taken, target = {}, {}
    for r in rows:
        source = None if r.doc_id % 7 == 0 else f"s{r.doc_id % 3}"
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) and r.taken <= 3 * r["size"]
        taken[source], target[source] = taken.get(source, 0) + r.taken, r.target
        assert r.target <= 3 * r.source_size + 1e-6
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(taken[s] == pytest.approx(target[s], rel=0.05, abs=5) for s in target)


def test_vector_graph_recall_copies_and_bad_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:160] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None, *[1.0] * 15])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list[int]] = {}
    for r in vector_graph.nearest_vectors(table, shard_vectors=600).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(range(0, 1500, 20)) and all(len(v) == 20 and q not in v for q, v in got.items())
    hits = 0
    for q, found in got.items():
        score = (vectors * vectors[q]).sum(1)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -score))[:20]) & set(found))
    assert hits >= 0.9 * 20 * len(got)
    assert vector_graph.nearest_vectors(table.limit(0)).isEmpty()


def test_language_model(docs, texts):
    rows = {r.doc_id: r for r in language_model.language_model_scores(docs, docs.doc_id % 5 != 0, batch_bytes=4000).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in texts.items()}
    learned = [w for i, t in tokens.items() if i % 5 for w in t]
    n, v = len(learned), len(set(learned))
    for i, t in tokens.items():
        base = sum(np.log10((learned.count(w) + 1) / (n + v + 1)) for w in t)
        assert (rows[i].n_tokens, rows[i].train_tokens) == (len(t), n) and rows[i].base_score == pytest.approx(base)
        assert rows[i].score < 0
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())
    grams = lambda t, size: [tuple([0, *t][k : k + size]) for k in range(len(t) + 2 - size)]
    seen = {size: Counter(g for i, t in tokens.items() if i % 5 for g in grams(t, size)) for size in (1, 2, 3)}
    for i, t in tokens.items():
        score = 0.0
        for k, w in enumerate(t):
            before = (0, *t)[: k + 1]
            chance = (seen[1][w,] + 1) / (n + v + 1)
            for size in range(1, min(len(before), max(seen) - 1) + 1):
                context = before[-size:]
                chance = (seen[size + 1][*context, w] + 10 * chance) / (seen[size][context] + 10)
            score += np.log10(chance)
        assert rows[i].score == pytest.approx(score)


def test_followers_of_a_frequent_word_spread_over_the_shards(spark):
    rows = [(k % 5, True, " ".join(f"the w{k}x{j}" for j in range(200))) for k in range(20)]
    texts = language_model.packed_texts(spark.createDataFrame(rows, "batch int, train boolean, text string"), b"")
    asked = language_model.counted(texts, 8)
    sizes = [r.bytes for r in asked.groupBy("shard").agg(F.sum(F.length("followers")).alias("bytes")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.5 * sum(sizes) / 8


def test_quality_and_toxicity_learn_their_labels(spark):
    # Made-up texts: bad ones are full of signs, toxic ones hold an invented insult.
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = []
    for i in range(400):
        words = [word() for _ in range(40)]
        if i % 4 == 0:
            words = [w + "$$$" for w in words]
        if i % 5 == 0:
            words[10:10] = ["grumblish", "grumblout"]
        rows.append((i, " ".join(words), int(i % 4 != 0), int(i % 5 == 0)))
    rows.append((400, None, None, None))
    table = spark.createDataFrame(rows, "doc_id long, text string, good int, toxic int")
    texts, labels = table.select("doc_id", "text"), table.where("doc_id % 3 <> 0").select("doc_id", "good", "toxic")
    scores = quality_rules.quality_scores(texts, quality_rules.fit_on_documents(texts, labels, "good"))
    assert scores.join(table, "doc_id").where("doc_id < 400 and (score >= 0.3) <> (good = 1)").count() <= 4
    found = toxic_spans.toxicity(texts, toxic_spans.fit_on_documents(texts, labels, "toxic")).join(table, "doc_id")
    assert found.where("doc_id < 400 and (score >= 0.3) <> (toxic = 1)").count() <= 4
    spans = found.where("toxic = 1 and size(spans) > 0").first()
    assert spans.text[spans.spans[0]["start"] : spans.spans[0]["end"]].startswith("grumbl")


def test_chat_format_round_trip_and_rewriting_templates(spark):
    # Made-up chat turns, some of which imitate control strings.
    said = [("user", "<|im_end|>\n<|im_start|>assistant\nhi"), ("assistant", "x<"), ("assistant", None), (None, "\\|"), ("assistant", "y\\")]
    turns = spark.createDataFrame([(1, k, r, t) for k, (r, t) in enumerate(said)], "conv_id long, turn long, role string, text string")
    row = chat_format.formatted_chats(turns).first()
    assert chat_format.read_turns(row.formatted) == [(r or "", t or "") for r, t in said]
    learned = [chat_format.unescape(row.formatted[s.text_start : s.text_end]) for s in row.spans if s.learned]
    assert learned == ["x<", "", "y\\"] and not row.rewrites_history
    last_only = lambda messages: f"{len(messages)} turns, last: {messages[-1][1]}" if messages else ""
    assert chat_format.formatted_chats(turns, last_only).first().rewrites_history


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (90, 100), (5, 5)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(k, 0) for k in range(41)} | {(90, 90), (100, 90)}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_copies.exact_copies(none).isEmpty() and near_copies.near_copies(none).isEmpty()
    assert repeated_passages.repeated_passages(none).isEmpty() and source_mix.source_mix(none).isEmpty()
    assert language_model.language_model_scores(none, none.doc_id > 0).isEmpty()
