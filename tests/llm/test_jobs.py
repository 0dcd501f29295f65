"""The corpus jobs over whole tables with odd rows, each against a plain version written apart."""

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from orderlens.llm import queries
from tests.llm.test_duplicates import groups


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, odd):
    """Text of each document, null as empty, by ascending doc_id."""
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


@pytest.fixture(scope="module")
def ids(texts, tokenizer):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer)
    encoder.encode_special_tokens = True
    return {i: encoder.encode(t, add_special_tokens=False).ids for i, t in texts.items()}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def crc(values):
    return zlib.crc32(struct.pack(f"<{len(values)}I", *values))


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_licence_phrases(spark, odd, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    found = by_id(queries.licence_notices(spark, odd))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        hits = [(k, label) for phrase, label in phrases.items() for k in range(len(words))
                if words[k:k + len(phrase.split())] == phrase.split()]
        places, labels, r = [k for k, _ in hits], {x for _, x in hits}, found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert sum(r.n_base for r in found.values()) > 0


def luhn(digits):
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in double)) % 10 == 0


STRICT = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_with_a_strict_format(spark, odd, texts):
    found = by_id(queries.personal_data_spans(spark, odd))
    assert found.keys() == texts.keys()
    total = Counter()
    for i, text in texts.items():
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in STRICT.items()
                 for m in re.finditer(pattern, text) if valid(m[0])]
        counts, r = Counter(s.split(":")[0] for s in spans), found[i]
        assert [r[f"n_{k}"] for k in STRICT] == [counts[k] for k in STRICT]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(r.spans.split(","))
        total += counts
    assert total.keys() == STRICT.keys()


def test_packed_pieces_hold_every_token_once(spark, odd, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, odd).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for i, values in ids.items():
        values, at = [*values, 0], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.length > 0 and r.doc_tokens == len(values)
            at += r.length
            assert r.ids_crc32 == crc(values[r.start:at])
        assert at == len(values)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) == -(-sum(len(x) + 1 for x in ids.values()) // 1024)


def test_token_files_list_documents_in_order(spark, odd, ids):
    found, start = by_id(queries.token_file_index(spark, odd)), 0
    assert found.keys() == ids.keys()
    for i, values in ids.items():
        assert tuple(found[i])[1:4] == (start, len(values) + 1, crc([*values, 2]))
        start += len(values) + 1


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))]
    if not shingles:
        return 0
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
    bits = [(int(((hashes >> np.uint64(b)) & np.uint64(1)).sum()) * 2 > len(hashes)) << b for b in range(64)]
    return sum(bits)


def test_near_duplicate_groups(spark, odd, texts):
    found = by_id(queries.near_duplicate_groups(spark, odd))
    prints = {i: fingerprint(t) for i, t in texts.items()}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{x:016x}" for i, x in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == groups(near, prints)
    assert near


def test_repeated_passages(spark, odd, texts):
    found, first, removed = by_id(queries.repeated_passages(spark, odd)), {}, 0
    assert found.keys() == texts.keys()
    for i, text in texts.items():  # ascending, so the first document met is the smallest
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - 49):
            if first.setdefault(hashlib.md5(" ".join(words[k:k + 50]).encode()).digest(), i) < i:
                gone[k:k + 50] = True
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert tuple(found[i])[1:4] == (len(words), gone.sum(), hashlib.sha256(kept.encode()).hexdigest())
        removed += gone.sum()
    assert removed


def test_near_duplicate_vectors(spark, odd):
    found = by_id(queries.near_duplicate_vectors(spark, odd), "vec_id")
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    labels, vectors = defaultdict(list), {}
    for r in rows:
        x = np.array([np.nan if v is None else v for v in r.embedding or []], float)
        if r.label is not None and len(x) and np.isfinite(x).all() and x.any():
            labels[r.label].append(r.vec_id)
            vectors[r.vec_id] = x / np.linalg.norm(x)
    near = [(a, b) for same in labels.values() for a in same for b in same
            if a != b and len(vectors[a]) == len(vectors[b]) and vectors[a] @ vectors[b] >= 0.98]
    links, component = Counter(a for a, _ in near), groups(near, [r.vec_id for r in rows])
    assert {i: tuple(r)[1:4] for i, r in found.items()} == {
        i: (links[i], c, c == i) for i, c in component.items()}


def auc(scores, labels):
    pairs = [(a > b) + (a == b) / 2 for a, x in zip(scores, labels) if x for b, y in zip(scores, labels) if not y]
    return sum(pairs) / len(pairs)


def test_toxicity_of_texts_with_labels_the_model_has_not_seen(spark, data_root):
    root = f"{data_root}/sf0.1"
    found = by_id(queries.toxicity_scores(spark, root))
    assert len(found) == spark.read.parquet(f"{root}/documents.parquet").count()
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    unseen = [(found[r.doc_id].score, r.toxic) for r in spark.read.parquet(f"{root}/labels.parquet").collect()
              if r.doc_id in found and found[r.doc_id].held_out and r.toxic is not None]
    assert auc(*zip(*unseen)) > 0.9


def test_pipeline_from_documents_to_sequences(spark, data_root, tokenizer, tmp_path):
    """Made-up documents join a corpus with enough labels for each language: each must be dropped, masked or kept."""
    from tokenizers import Tokenizer

    root = f"{data_root}/sf0.1"
    tables = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels", "benchmark")}
    question = max((r.text for r in tables["benchmark"].collect()), key=len)
    clean = " ".join(f"harbour{k} lantern{k * 7 % 31} drifts past quay{k * 5 % 17}" for k in range(40))
    other = " ".join(f"meadow{k} kettle{k * 3 % 29} hums near barn{k * 11 % 13}" for k in range(40))
    planted = {  # the address is made up for the test
        9_000_001: clean, 9_000_002: clean, 9_000_003: clean.upper(), 9_000_004: f"{other[:400]} {question} {other[400:]}",
        9_000_005: f"{other} write to rowan.quill@example.org today", 9_000_006: None}
    schema = tables["documents"].schema
    rows = [tuple({"doc_id": i, "text": t, "source": "made-up"}.get(c) for c in schema.names) for i, t in planted.items()]
    tables["documents"] = tables["documents"].unionByName(spark.createDataFrame(rows, schema))
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    tokens, decoder = defaultdict(dict), Tokenizer.from_file(tokenizer)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        tokens[r.doc_id][r.start] = bytes(r.ids)
    kept = {i: decoder.decode(np.frombuffer(b"".join(p[k] for k in sorted(p)), "<u4")[:-1].tolist(), skip_special_tokens=False)
            for i, p in tokens.items()}
    assert planted.keys() & kept.keys() == {9_000_001, 9_000_005, 9_000_006}
    assert kept[9_000_001] == clean
    assert kept[9_000_005].startswith(other) and "rowan.quill" not in kept[9_000_005]
    assert not any(re.search(STRICT["email"][0], t) for t in kept.values())
    labels = {r.doc_id: r.toxic for r in tables["labels"].collect()}
    before = Counter(labels[r.doc_id] for r in tables["documents"].collect() if r.doc_id in labels)
    after = Counter(labels[i] for i in kept if i in labels)
    assert after[1] < 0.25 * before[1] and after[0] > 0.75 * before[0]
