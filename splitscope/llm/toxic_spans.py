"""Toxic spans by a linear-chain conditional random field.

Labels of documents become labels of tokens: words, and beginnings of words, that occur
far more often in toxic documents than in others are signs, and in a toxic document the
tokens that bear a sign are its toxic ones. The field learns from such tagged tokens how
much each sign says and how tags follow each other. Forward and backward messages give
every token's probability. A document's score weighs how surely any of its tokens is toxic,
how many are, and how long it is: in a long text a single suspicious word means little.

Most tokens bear no sign. They all act on the chain alike, so a run of them is one power
of the same matrix, and the messages only stop at the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitscope.llm.staging import documents, staged
from splitscope.llm.text_hashes import shingles, slices, words

#: Labelled documents the field is fitted on at most, drawn by a hash of their id.
SAMPLE = 20_000
#: Signs the field weighs at most, the most telling ones.
SIGNS = 20_000
TOKEN = re.compile(r"\w+")
#: Tokens on either side of a sign in a training sequence.
AROUND = 4
#: Runs of tokens without a sign longer than this act like one of this length.
LONGEST_RUN = 64
#: Token weights a worker remembers before it starts afresh.
REMEMBERED = 500_000


def signs_of(word: str) -> tuple[str, ...]:
    """The word and, for longer ones, its first four and five letters."""
    return (word, *(word[:n] + "*" for n in (4, 5) if len(word) > n))


def lower(text: str) -> str:
    """The text in lower case, each character in its place."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def summary(probabilities: list[float], n_tokens: int) -> np.ndarray:
    """What a document's score rests on: a constant, the surest token, how many there are, how dense they are."""
    total = sum(probabilities)
    doubt = -np.log(np.prod([1 - p for p in probabilities]) + 1e-4)
    return np.array([1.0, doubt, np.log1p(total), np.log1p(1000 * total / (n_tokens + 50)), max(probabilities, default=0.0)])


def logistic(rows: np.ndarray, labels: np.ndarray, decay: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method, with a quadratic penalty on all but the constant."""
    weights = np.zeros(rows.shape[1])
    penalty = decay * np.eye(len(weights))
    penalty[0, 0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - p) - penalty @ weights
        weights = weights + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, slope)
    return weights


@dataclass
class TokenField:
    """A fitted field: weight per sign, weight of the toxic tag, and of each step from tag to tag."""

    weights: dict[str, float]
    bias: float
    steps: np.ndarray
    #: Weights of what :func:`summary` says of a document.
    verdict: np.ndarray | None = None

    def __post_init__(self):
        self.known: dict[str, float] = {}
        self.move = np.exp(self.steps)
        plain = self.move * np.exp([0.0, self.bias])
        self.runs = [np.eye(2)]
        for _ in range(LONGEST_RUN):
            power = self.runs[-1] @ plain
            self.runs.append(power / power.max())

    def weight(self, word: str) -> float:
        """What a token's signs add up to; 0 without any."""
        if word not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = sum(self.weights.get(s, 0.0) for s in signs_of(word))
        return self.known[word]

    def probabilities(self, weights: list[float]) -> list[tuple[int, float]]:
        """Position and probability of being toxic of every token that bears a sign."""
        at = [k for k, w in enumerate(weights) if w]
        if not at:
            return []
        gaps = [min(b - a - 1, LONGEST_RUN) for a, b in zip([-1, *at], [*at, len(weights)])]
        emit = [np.array([1.0, np.exp(min(weights[k] + self.bias, 60.0))]) for k in at]
        ahead, message = [], np.array([1.0, 0.0])
        for gap, e in zip(gaps, emit):
            message = (message @ self.runs[gap] @ self.move) * e
            message = message / message.sum()
            ahead.append(message)
        found, message = [], np.ones(2)
        for k in range(len(at) - 1, -1, -1):
            message = self.runs[gaps[k + 1]] @ message
            both = ahead[k] * message
            found.append((at[k], float(both[1] / both.sum())))
            message = self.move @ (emit[k] * message)
            message = message / message.sum()
        return found[::-1]

    def marks(self, lowered: str) -> tuple[list[tuple[int, float]], int]:
        """Probabilities of the tokens with a sign, and the number of all tokens."""
        known, weight = self.known, self.weight
        weights = [known[w] if w in known else weight(w) for w in TOKEN.findall(lowered)]
        return self.probabilities(weights), len(weights)

    def read(self, text: str) -> tuple[float, list[dict]]:
        """Score of a text, and its toxic spans in characters."""
        lowered = lower(text)
        found, n = self.marks(lowered)
        score = float(1 / (1 + np.exp(-summary([p for _, p in found], n) @ self.verdict)))
        toxic = {k: p for k, p in found if p >= 0.5}
        if not toxic:
            return score, []
        spans: list[dict] = []
        before = -2
        for k, token in enumerate(TOKEN.finditer(lowered)):
            if k in toxic:
                if before == k - 1:
                    spans[-1] |= {"end": token.end(), "probability": max(spans[-1]["probability"], toxic[k])}
                else:
                    spans.append({"start": token.start(), "end": token.end(), "probability": toxic[k]})
                before = k
        return score, spans


def train(sequences: np.ndarray, tags: np.ndarray, n_signs: int, steps: int = 200, rate: float = 0.2, decay: float = 1e-4) -> tuple[np.ndarray, float, np.ndarray]:
    """Maximum-likelihood weights by gradient ascent (Adam).

    ``sequences`` holds the sign numbers of each token (sequence, token, sign), ``n_signs``
    where there is none; ``tags`` is 1 for toxic tokens. Sequences begin after a clean token.
    """
    n, length = tags.shape
    parameters = np.concatenate([np.zeros(n_signs + 1), [-2.0], np.zeros(4)])
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    came = np.concatenate([np.zeros((n, 1), int), tags[:, :-1]], axis=1)
    steps_seen = np.bincount((came * 2 + tags).ravel(), minlength=4) / n
    for t in range(1, steps + 1):
        weights, bias, move = parameters[: n_signs + 1], parameters[n_signs + 1], np.exp(parameters[n_signs + 2 :].reshape(2, 2))
        emit = np.ones((n, length, 2))
        emit[:, :, 1] = np.exp(np.clip(weights[sequences].sum(2) + bias, -30, 30))
        ahead = np.zeros((n, length + 1, 2))
        ahead[:, 0, 0] = 1
        for k in range(length):
            ahead[:, k + 1] = ahead[:, k] @ move * emit[:, k]
            ahead[:, k + 1] /= ahead[:, k + 1].sum(1, keepdims=True)
        back = np.ones((n, 2))
        expected = np.zeros((n, length))
        steps_expected = np.zeros((2, 2))
        for k in range(length - 1, -1, -1):
            pair = ahead[:, k, :, None] * move * (emit[:, k] * back)[:, None, :]
            pair /= pair.sum((1, 2), keepdims=True)
            expected[:, k] = pair[:, :, 1].sum(1)
            steps_expected += pair.sum(0)
            back = (emit[:, k] * back) @ move.T
            back /= back.sum(1, keepdims=True)
        missing = (tags - expected) / n
        slope = np.concatenate(
            [
                np.bincount(sequences.ravel(), np.repeat(missing.ravel(), sequences.shape[2]), minlength=n_signs + 1),
                [missing.sum()],
                steps_seen - steps_expected.ravel() / n,
            ]
        ) - decay * parameters
        slope[n_signs] = 0
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        parameters = parameters + rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return parameters[:n_signs], float(parameters[n_signs + 1]), parameters[n_signs + 2 :].reshape(2, 2)


def _with_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest hash of three successive words, which near copies mostly share."""
    for batch in batches:
        sets = [s for _, _, letters, bounds in slices(batch.column(0)) for s in shingles(*words(letters, bounds))]
        sketch = pa.array([int(s[0]) >> 1 if len(s) else 0 for s in sets], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns, sketch], [*batch.schema.names, "sketch"])


def _sign_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update({s for w in set(TOKEN.findall(text.lower())) for s in signs_of(w)})
    for toxic, found in counts.items():
        names = list(found)
        for k in range(0, len(names), 50_000):
            part = names[k : k + 50_000]
            yield pa.RecordBatch.from_pydict(
                {"sign": part, "toxic": pa.array([toxic] * len(part), pa.int32()), "n": pa.array([found[s] for s in part], pa.int64())}
            )


def fit_on_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE
) -> TokenField:
    """Fits on at most ``sample`` of the labelled documents; rows without a label are left out.

    Without toxic documents to learn from no token bears a sign, and all scores are low.
    """
    usable = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("toxic_label"))
    drawn = staged(usable.orderBy(F.xxhash64(id_col), id_col).limit(sample), "labelled-sample")
    labelled = documents(docs, id_col, text_col).join(drawn, id_col).select(F.col(text_col).alias("text"), "toxic_label")
    # Copies of one toxic document would make signs of all its words.
    sketched = labelled.mapInArrow(_with_sketch, "text string, toxic_label int, sketch long")
    texts = staged(sketched.dropDuplicates(["sketch", "toxic_label"]).drop("sketch").repartition(12), "labelled-texts")
    kinds = {r["toxic_label"]: r["count"] for r in texts.groupBy("toxic_label").count().collect()}
    in_toxic = F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0))
    in_clean = F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0))
    counted = staged(
        texts.mapInArrow(_sign_counts, "sign string, toxic int, n long")
        .groupBy("sign")
        .agg(in_toxic.alias("t"), in_clean.alias("c"))
        .where("t + c >= 3"),
        "sign-counts",
    )
    # A sign must say more than the most telling of as many random words would.
    share = max(kinds.get(1, 0), 1) / max(sum(kinds.values()), 2)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / ((F.col("t") + F.col("c")) * expected))).otherwise(0.0)
    evidence = part(F.col("t"), share) + part(F.col("c"), 1 - share)
    chance = float(np.log(max(counted.count(), 1))) + 2
    telling = (
        counted.where((F.col("t") > 2 * share * (F.col("t") + F.col("c"))) & (evidence > chance))
        .orderBy(evidence.desc(), "sign")
        .limit(SIGNS)
    )
    number = {r["sign"]: k for k, r in enumerate(telling.select("sign").collect())}
    none = len(number)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 * AROUND + 1
        for batch in batches:
            signs, tags = [], []
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = TOKEN.findall(text.lower())
                marked = [k for k, w in enumerate(words) if any(s in number for s in signs_of(w))]
                for middle in marked or [len(words) // 2]:
                    row = [words[k] if 0 <= k < len(words) else "" for k in range(middle - AROUND, middle + AROUND + 1)]
                    found = [[number.get(s, none) for s in signs_of(w)] for w in row]
                    signs.append([n for f in found for n in (*f, none, none)[:3]])
                    tags.append([int(toxic == 1 and any(n != none for n in f)) for f in found])
            if signs:
                yield pa.RecordBatch.from_pydict(
                    {"signs": pa.array(signs, pa.list_(pa.int32())), "tags": pa.array(tags, pa.list_(pa.int32()))}
                )

    table = texts.mapInArrow(sequences, "signs array<int>, tags array<int>").toArrow()
    if not none or not table.num_rows:
        return TokenField({}, -6.0, np.zeros((2, 2)), np.array([-5.0, 0, 0, 0, 0]))
    stack = lambda name: table[name].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    tags = stack("tags").astype(int)
    weights, bias, steps = train(stack("signs").reshape(*tags.shape, 3), tags, none)
    field = TokenField({s: float(weights[k]) for s, k in number.items()}, bias, steps)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                found, n = field.marks(lower(text))
                rows.append(summary([p for _, p in found], n).tolist())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["summary", "toxic_label"])

    told = texts.mapInArrow(summaries, "summary array<double>, toxic_label int").toArrow()
    rows = told["summary"].combine_chunks().flatten().to_numpy().reshape(told.num_rows, -1)
    field.verdict = logistic(rows, told["toxic_label"].to_numpy())
    return field


def toxicity(docs: DataFrame, field: TokenField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``score`` (0 to 1) and toxic ``spans`` of every document.

    Spans are start, end (characters) and probability. Null and empty texts score lowest;
    whole texts are read; repeated rows are scored each; other columns are ignored.
    """
    texts = documents(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast((field.weights, field.bias, field.steps, field.verdict))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TokenField(*shared.value)
        for batch in batches:
            found = [reader.read(text.as_py()) for text in batch.column(1)]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array([x for _, x in found], kind)], [id_col, "score", "spans"]
            )

    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("probability", T.DoubleType())])
    return texts.mapInArrow(run, T.StructType([texts.schema[id_col], T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(span))]))
