"""Find personal data by letting weak labelers vote and weighing them by their reliability.

Spans with a strict format (mail address, network address, card, telephone)
count as they are. Looser candidates, such as a number in the form of a
telephone number, a person's name or an address, are judged: format, context
and gazetteer labelers vote on each. Expectation-maximisation over the counts
of all vote patterns in the corpus estimates how reliable each labeler is, and
a logistic classifier trained on the resulting posteriors decides on the spans.
"""

from __future__ import annotations

import bisect
import itertools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import portions, small_batches, whole_texts

STRICT = ("email", "ip", "card", "phone")
LOOSE = ("contact", "identity", "account", "secret", "address", "person")

# Matches run from the leftmost start. Possessive digits can't be given back,
# so that long digit runs take linear time.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HAS_DIGIT = re.compile("[0-9]")
_CANDIDATES = {
    "contact": re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
    "identity": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    "account": re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?![A-Za-z0-9])"),
    "secret": re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{24,}(?![A-Za-z0-9_-])"),
    "address": re.compile(r"(?<![\w.,-])[0-9]{1,5} (?:[A-Z][a-z]+ ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Square)\b"),
}
_TWO_NAMES = re.compile(r"\b(?=([A-Z][a-z]+)\.? [A-Z][a-z])")
_PERSON = re.compile(r"[A-Z][a-z]+\.?(?: [A-Z][a-z]+){1,2}")

#: Gazetteers: given names that may begin a person's name, forms of address, and places after a street.
GIVEN_NAMES = frozenset("""
    Adam Alice Ana Andrea Anna Antonio Carlos Carmen Charlotte Claire Daniel David Elena Elizabeth Emily Emma Eva
    Francisco Hans Helen Henry Isabel Jack James Jane Jean Johann John Jose Juan Julia Karl Laura Linda Louis Lucia Luis
    Manuel Maria Marie Mark Martin Mary Michael Miguel Nicole Olivia Patricia Paul Peter Pierre Robert Sarah Sofia
    Sophie Stefan Susan Thomas William
""".split())
TITLES = frozenset(["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Madame", "Monsieur"])
PLACES = frozenset("""
    Amsterdam Barcelona Berlin Boston Brussels Chicago Cologne Dallas Dublin Frankfurt Geneva Hamburg Houston Lisbon
    London Lyon Madrid Marseille Miami Milan Munich Oxford Paris Philadelphia Phoenix Rome Seattle Seville Stuttgart
    Toronto Valencia Vienna Zurich
""".split())

#: Words near a span that speak for each kind.
CONTEXT = {
    "contact": {"phone", "tel", "telephone", "mobile", "call", "fax", "contact"},
    "identity": {"ssn", "social", "security", "identity", "passport", "national"},
    "account": {"iban", "account", "bank", "konto", "compte", "cuenta"},
    "secret": {"key", "token", "secret", "password", "api", "apikey", "credential", "auth"},
    "address": {"address", "live", "lives", "home", "deliver", "ship", "resident", "wohnt", "calle", "rue"},
    "person": {"name", "named", "dear", "signed", "contact", "patient", "customer", "born", "regards", "sincerely"},
}
#: Words that speak against personal data: the number is one of a product, law or build.
OTHER_USE = {"isbn", "version", "part", "model", "order", "item", "invoice", "commit", "sha", "md5", "checksum", "page",
             "university", "street", "airport", "prize", "award", "theorem"}


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each span with a strict format, by kind and start."""
    found, last = [], 0
    for m in _LOCAL.finditer(text) if "@" in text else ():
        start, domain = max(m.start(), last), _DOMAIN.match(text, m.end())
        if domain and start < m.end() - 1:
            last = domain.end()
            found.append(("email", start, last))
    if _HAS_DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16:
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and _luhn(digits):
                    found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def votes(text: str, kind: str, start: int, end: int) -> tuple[int, ...]:
    """What each labeler says about a candidate: 1 for personal data, 0 against, -1 nothing."""
    span = text[start:end]
    near = {w.lower() for w in re.findall(r"[^\W\d_]+", text[max(start - 60, 0):start] + " " + text[end:end + 30])}
    digits = re.sub("[^0-9]", "", span)
    if kind == "secret":
        form = int(len(set(span)) >= 12)
    elif kind == "account":
        moved = span.replace(" ", "")
        form = int(int("".join(str(int(c, 36)) for c in moved[4:] + moved[:4])) % 97 == 1)
    elif kind == "identity":
        form = int(digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000")
    elif kind == "contact":
        form = int(digits[0] not in "01" and digits[3] not in "01")
    else:
        form = -1  # the pattern says no more than that capitals stand there
    listed = -1
    if kind == "person":
        listed = 1 if span.split()[0] in GIVEN_NAMES else -1
    elif kind == "address" and PLACES.intersection(re.findall("[A-Z][a-z]+", text[end:end + 40])):
        listed = 1
    return (listed, form, 1 if near & CONTEXT[kind] else -1, 0 if near & OTHER_USE else -1,
            0 if len(digits) > 2 and len(set(digits)) <= 2 else -1, 1 if text[max(start - 2, 0):start].strip()[-1:] in (":", "=", '"') and start else -1)


def _candidates(text: str):
    if _HAS_DIGIT.search(text):
        for kind, pattern in _CANDIDATES.items():
            for m in pattern.finditer(text):
                yield kind, m.start(), m.end(), votes(text, kind, *m.span())
    last = 0
    for m in _TWO_NAMES.finditer(text):
        if m.start() >= last and (m[1] in GIVEN_NAMES or m[1] in TITLES):
            last = _PERSON.match(text, m.start()).end()
            yield "person", m.start(), last, votes(text, "person", m.start(), last)


@dataclass(frozen=True)
class SpanModel:
    """Weights of the votes for each kind of candidate; the first one is the bias."""

    weights: dict[str, np.ndarray]

    def accepts(self, kind: str, vote: tuple[int, ...]) -> bool:
        weights = self.weights.get(kind)
        return weights is not None and float(_features(np.array([vote]))[0] @ weights) > 0


def _features(patterns: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(patterns), 1)), patterns == 1, patterns == 0]).astype(float)


def reliabilities(patterns: np.ndarray, counts: np.ndarray, prior: float = 0.5):
    """Posterior of each vote pattern, by expectation-maximisation with independent labelers.

    Labelers start as right three times in four, which fixes the meaning of the two classes.
    """
    said = [patterns == v for v in (1, 0, -1)]
    posterior = 1 / (1 + 3.0 ** ((patterns == 0).sum(1) - (patterns == 1).sum(1)))
    for _ in range(200):
        odds = np.log(prior / (1 - prior))
        for sign, share in ((1, posterior), (-1, 1 - posterior)):
            mass = (counts * share)[:, None]
            each = [(mass * s).sum(0) + (1.0 if v < 0 else 0.75 if (v == 1) == (sign == 1) else 0.25)
                    for v, s in zip((1, 0, -1), said)]
            total = sum(each)
            odds = odds + sign * sum((s * np.log(e / total)).sum(1) for s, e in zip(said, each))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.allclose(new, posterior, atol=1e-6):
            break
        prior = float(np.clip((counts * new).sum() / counts.sum(), 0.05, 0.95))
        posterior = new
    return new


def fit(documents: DataFrame) -> SpanModel:
    """Weigh the labelers by the votes on all candidates of the corpus.

    Only the count of each vote pattern reaches the driver, at most 729 for each kind.
    """
    def run(batches):
        for batch in portions(batches):
            found = [(kind, list(vote)) for t in batch["text"].to_pylist() for kind, _, _, vote in _candidates(t)]
            yield pa.RecordBatch.from_pydict({"kind": pa.array([f[0] for f in found], pa.string()),
                                              "vote": pa.array([f[1] for f in found], pa.list_(pa.int32()))})

    rows = whole_texts(documents).mapInArrow(run, "kind string, vote array<int>").groupBy("kind", "vote").count()
    found: dict[str, list] = {}
    for row in rows.orderBy("kind", "vote").collect():
        found.setdefault(row.kind, []).append((row.vote, row["count"]))
    weights = {}
    for kind, some in found.items():
        patterns, counts = np.array([v for v, _ in some]), np.array([c for _, c in some], float)
        target, x, beta = reliabilities(patterns, counts), _features(patterns), np.zeros(1 + 2 * patterns.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            w = counts * p * (1 - p)
            beta = beta + np.linalg.solve((x * w[:, None]).T @ x + np.eye(len(beta)), x.T @ (counts * (target - p)) - beta)
        weights[kind] = beta
    return SpanModel(weights)


def spans(text: str, model: SpanModel) -> list[tuple[str, int, int]]:
    """All spans of a text, by kind and start. Candidates that overlap a strict span are dropped."""
    found = strict_spans(text)
    sure = sorted((a, b) for _, a, b in found)
    starts, ends = [a for a, _ in sure], list(itertools.accumulate((b for _, b in sure), max))

    def free(start: int, end: int) -> bool:
        before = bisect.bisect_left(starts, end)
        return not before or ends[before - 1] <= start

    return found + [(kind, a, b) for kind, a, b, vote in _candidates(text) if model.accepts(kind, vote) and free(a, b)]


def find_personal_data(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Spans of personal data in each whole text; a null text is empty.

    Returns doc_id and spans, an array of kind, start and end in code points
    (end exclusive), ordered by kind as in STRICT and LOOSE and then by start.
    Repeated rows and rows without a doc_id are searched like any other.
    """
    model = model or fit(documents)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches):
        for batch in portions(batches):
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in spans(t, model)]
                     for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(kind))], ["doc_id", "spans"])

    return whole_texts(documents).mapInArrow(
        run, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>")


def masked(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``documents`` with each span replaced by its kind in angle brackets; all columns stay."""
    model = model or fit(documents)

    def mask(text: str | None) -> str | None:
        if not text:
            return text
        parts, at = [], 0
        for kind, start, end in sorted(spans(text, model), key=lambda s: (s[1], -s[2])):
            if start >= at:
                parts += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join(parts) + text[at:]

    def run(batches):
        for batch in portions(batches):
            column = batch.schema.get_field_index("text")
            yield batch.set_column(column, "text", pa.array([mask(t) for t in batch["text"].to_pylist()], pa.string()))

    small_batches(documents.sparkSession)
    return documents.mapInArrow(run, documents.schema)
