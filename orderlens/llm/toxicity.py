"""Score texts for insults with a subsequence string kernel.

The kernel of two words sums, over all sequences of three symbols that both
hold, the product of their weights; gaps between the symbols lower a weight
but don't void it. An insult with an inserted or missing character thus stays
close to the plain one. A support vector machine is trained on the kernel with
Nyström landmarks. Its decision is linear in the weighted subsequences, so the
landmarks fold into one table with a value for each sequence, and scoring a
text is a few table look-ups for each character, exact to the trained model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import portions, small_batches, stored, whole_texts

#: Places of the second and third symbol after the first.
GAPS = [(a, b) for b in range(2, 5) for a in range(1, b)]
DECAY = 0.6
#: Score from which on a text counts as toxic.
TOXIC_FROM = 0.3
#: Labelled texts of either kind without which no model is trained.
LEAST_TEXTS = 8
_WEIGHTS = np.array([DECAY ** (b - 2) for _, b in GAPS], np.float32)
_CODES = 1 << 15

# Letters are 1 to 26 in either case, bytes beyond ASCII share five symbols,
# white space parts words, and everything else is dropped as inserted.
_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = bytes(27 + (b & 31) % 5 if b >= 128 else (b & 31) if chr(b).isalpha() else 0 for b in range(256))
_DROPPED = bytes(b for b in range(128) if not chr(b).isalpha() and b not in _SPACE)


def _stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts with a 0 after each word and text, and each symbol's text."""
    parts = [t.translate(_SYMBOLS, _DROPPED) + b"\0" for t in texts]
    symbols = np.frombuffer(b"\0\0" + b"".join(parts) + b"\0" * 4, np.uint8)
    text = np.r_[0, 0, np.repeat(np.arange(len(parts)), [len(p) for p in parts]), [max(len(parts) - 1, 0)] * 4]
    # Letters spelled out one by one make one word.
    space, single = symbols == 0, np.zeros(len(symbols), bool)
    single[1:-1] = ~space[1:-1] & space[:-2] & space[2:]
    between = np.zeros(len(symbols), bool)
    between[1:-1] = space[1:-1] & single[:-2] & single[2:] & (text[:-2] == text[2:])
    return symbols[~between], text[~between]


def _words(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each word."""
    space = symbols == 0
    starts = np.flatnonzero(~space[1:] & space[:-1]) + 1
    return starts, np.flatnonzero(space[1:] & ~space[:-1]) + 1 - starts


def _subsequences(symbols: np.ndarray):
    """For each gap pattern: weight, the code of the sequence at each place, and whether it lies in one word.

    The 0 before a word counts as its first symbol, so a sequence can mark the word's start.
    """
    wide, word = symbols.astype(np.uint16), np.cumsum(symbols == 0, dtype=np.int32)
    for (a, b), weight in zip(GAPS, _WEIGHTS):
        n = len(wide) - b
        yield weight, wide[:n] << 10 | wide[a:a + n] << 5 | wide[b:], word[:n] == word[b:]


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Size of a word's features if no sequence repeats in it."""
    return np.sqrt(sum(w * w * np.maximum(lengths + 1 - b, 0) for (_, b), w in zip(GAPS, _WEIGHTS)) + 1e-9)


def _decisions(symbols: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and decision value of each word; ``table`` holds one value, or a row of them, for each code."""
    values = np.zeros((len(symbols), *table.shape[1:]), np.float32)
    for weight, codes, inside in _subsequences(symbols):
        part = table[codes]
        part *= (inside * weight).reshape(-1, *[1] * (table.ndim - 1))
        values[:len(codes)] += part
    starts, lengths = _words(symbols)
    if not len(starts):
        return starts, values[:0]
    return starts, np.add.reduceat(values, starts - 1) / _norms(lengths).reshape(-1, *[1] * (table.ndim - 1))


def _train(words: list[str], toxic: np.ndarray, clean: np.ndarray, n_landmarks: int) -> tuple[np.ndarray, float]:
    """A linear support vector machine on Nyström features of words.

    ``toxic`` and ``clean`` are the shares of either kind of text that hold a
    word, and weigh it as an example of that kind. Returns the value of each
    subsequence and the bias.
    """
    order = np.argsort(clean - toxic, kind="stable")
    landmarks = [words[i] for i in np.unique(np.r_[order[:n_landmarks // 2], order[::max(len(order) * 2 // n_landmarks, 1)]])]
    symbols, _ = _stream([" ".join(landmarks).encode()])
    starts, lengths = _words(symbols)
    basis = np.zeros((_CODES, len(starts)), np.float32)
    owner = np.cumsum(np.isin(np.arange(len(symbols)), starts - 1)) - 1
    for weight, codes, inside in _subsequences(symbols):
        inside &= owner[:len(codes)] >= 0
        np.add.at(basis, (codes[inside], owner[:len(codes)][inside]), weight)
    basis /= _norms(lengths)
    sizes, vectors = np.linalg.eigh(basis.T.astype(float) @ basis)
    some = sizes > sizes.max() * 1e-4
    whiten = vectors[:, some] / np.sqrt(sizes[some])

    features = np.vstack([_decisions(_stream([" ".join(words[i:i + 2000]).encode()])[0], basis)[1] @ whiten
                          for i in range(0, len(words), 2000)])
    x = np.hstack([features, np.ones((len(features), 1))])
    as_toxic, as_clean = len(words) * toxic / toxic.sum(), 4 * len(words) * clean / clean.sum()
    beta, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(20):  # Newton steps for the squared hinge loss
        value = x @ beta
        up, down = as_toxic * (value < 1), as_clean * (value > -1)
        last, beta = beta, np.linalg.solve((x * (up + down)[:, None]).T @ x + ridge, x.T @ (up - down))
        if np.allclose(last, beta, atol=1e-4):
            break
    return (basis @ (whiten @ beta[:-1])).astype(np.float32), float(beta[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """The value of each subsequence, and the line from a text's worst word to the log-odds of its label."""

    table: np.ndarray
    slope: float
    offset: float

    def worst(self, texts: list[bytes]) -> np.ndarray:
        """The highest decision value of any word in each text; far below 0 without words."""
        symbols, text = _stream(texts)
        starts, values = _decisions(symbols, self.table)
        worst = np.full(len(texts), -3.0)
        np.maximum.at(worst, text[starts], values)
        return worst

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(texts) + self.offset, -30, 30)))

    def score(self, documents: DataFrame) -> DataFrame:
        """doc_id and score of each document. Null and empty texts get one as well."""
        def run(batches):
            for batch in portions(batches, 1_000_000):
                scores = self.scores(batch["text"].cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

        return whole_texts(documents).mapInArrow(run, "doc_id bigint, score double")

    def keep_clean(self, documents: DataFrame, below: float = TOXIC_FROM) -> DataFrame:
        """``documents``, with all their columns, that score less than ``below``."""
        def run(batches):
            for batch in portions(batches, 1_000_000):
                texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
                yield batch.filter(pa.array(self.scores(texts) < below))

        small_batches(documents.sparkSession)
        return documents.mapInArrow(run, documents.schema)


def _untrained(toxic: int, clean: int) -> ToxicityModel:
    """The same score for every text: the share of toxic labels, but never enough to call a text toxic."""
    share = min((toxic + 1) / (toxic + clean + 2), 0.9 * TOXIC_FROM)
    return ToxicityModel(np.zeros(_CODES, np.float32), 0.0, float(np.log(share / (1 - share))))


def _calibrate(worst: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the worst word's value."""
    x, beta = np.c_[worst, np.ones(len(worst))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta + np.linalg.solve(hessian, x.T @ (weights * (toxic - p)) - 1e-3 * beta)
    return float(beta[0]), float(beta[1])


def fit(documents: DataFrame, labels: DataFrame, *, texts: int = 4000, words: int = 20_000,
        landmarks: int = 400) -> ToxicityModel:
    """Train on texts that ``labels`` (doc_id, toxic 0 or 1) marks.

    At most ``texts`` texts of either kind are drawn, by a hash of doc_id, and
    read whole; three in four train the machine and the others its
    probabilities. Of their words, the ``words`` found in the largest share of
    either kind are examples. Null labels are ignored, and so are labels without
    a text. With fewer than LEAST_TEXTS texts of either kind, or if the trained
    model can't tell them apart, every text gets one score below TOXIC_FROM:
    nothing counts as toxic for lack of labels.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    drawn = known.where("toxic = 1").orderBy(order).limit(texts).unionAll(
        known.where("toxic = 0").orderBy(order).limit(texts))
    sample = stored(whole_texts(documents).join(F.broadcast(drawn), "doc_id").select(
        "toxic", (F.pmod(order, F.lit(4)) == 0).alias("later"), "text"), "labelled-texts")

    def distinct(batches):
        for batch in portions(batches):
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                found = sorted({w for w in text.translate(None, _DROPPED).lower().split() if len(w) > 2})
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array(found, pa.binary()).cast(pa.string()), "toxic": pa.array([toxic] * len(found), pa.int32())})

    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic_texts, clean_texts = sizes.get(1, 0), sizes.get(0, 0)
    if min(toxic_texts, clean_texts) < LEAST_TEXTS:
        return _untrained(toxic_texts, clean_texts)
    counts = sample.where("not later").mapInArrow(distinct, "word string, toxic int").groupBy("word").agg(
        (F.sum("toxic") / sizes[1]).alias("toxic"), (F.sum(1 - F.col("toxic")) / sizes[0]).alias("clean"))
    examples = counts.orderBy(F.greatest("toxic", "clean").desc(), "word").limit(words).collect()
    if not (sum(r.toxic for r in examples) and sum(r.clean for r in examples)):
        return _untrained(toxic_texts, clean_texts)
    table, bias = _train([r.word for r in examples], np.array([r.toxic for r in examples]),
                         np.array([r.clean for r in examples]), landmarks)
    model = ToxicityModel(table, 1.0, 0.0)

    def worst(batches):
        for batch in portions(batches, 1_000_000):
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(
                model.worst(batch["text"].cast(pa.binary()).to_pylist()))], ["toxic", "worst"])

    def values(of: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        found = of.select("toxic", "text").mapInArrow(worst, "toxic int, worst double").collect()
        return np.array([v.worst for v in found]), np.array([v.toxic for v in found])

    value, toxic = values(sample.where("later"))
    if len(set(toxic)) < 2:
        value, toxic = values(sample)
    # The kinds are drawn apart, so each text stands for as many labels as its kind has.
    labels_of = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    weights = np.where(toxic == 1, labels_of[1] / toxic_texts, labels_of[0] / clean_texts)
    slope, offset = _calibrate(value, toxic, weights / weights.mean())
    model = ToxicityModel(table, slope, offset)
    called = 1 / (1 + np.exp(-np.clip(slope * value + offset, -30, 30))) >= TOXIC_FROM
    return model if slope > 0 and called[toxic == 0].mean() < 0.5 else _untrained(toxic_texts, clean_texts)
