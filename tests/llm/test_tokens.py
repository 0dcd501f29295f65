import numpy as np
from tokenizers import Tokenizer

from orderlens.llm import packing, token_files
from orderlens.llm.tokens import TextEncoder

# Made-up texts with every kind of white space, a special token's string, emoji and long runs.
TEXTS = ["", None, " ", "a", "  two  spaces ", "line\n\nbreak\r\n\ttab ", "<|endoftext|> it's. Fine,ok",
         "nb sp   wide\x1cfs", "emoji 🎉🎉 é ß 漢字", "word. " * 900, "x" * 3000, "1 22 333,4.5"]


def plain_ids(path, text, end):
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    return [*plain.encode(text or "", add_special_tokens=False).ids, end]


def test_encoder_equals_the_tokenizer_with_a_full_and_an_empty_cache(tokenizer):
    texts = [t or "" for t in TEXTS]
    for most in (0, 5, 100_000):
        encoder = TextEncoder(tokenizer, most)
        for _ in range(2):
            found = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)]
            assert found == [plain_ids(tokenizer, t, 0)[:-1] for t in texts]


def test_every_token_is_packed_once_and_in_place(documents, tokenizer):
    rows = [(i, t, ["a", "b", None][i % 3]) for i, t in enumerate(TEXTS)] + [(100 + i, "tiny", f"s{i}") for i in range(9)]
    for weights in (None, {"a": 0.7, "b": 0.3}):
        pieces = packing.pack(documents(rows), tokenizer, window=64, weights=weights).collect()
        found, used = {}, {}
        for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
            ids = np.frombuffer(p.ids, "<u4").tolist()
            assert len(ids) == p.length > 0 and p.start == len(found.setdefault(p.doc_id, []))
            found[p.doc_id] += ids
            used.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert found == {i: plain_ids(tokenizer, t, 0) for i, t, _ in rows}
        assert sorted(used) == list(range(len(used)))
        for number, parts in used.items():
            ends = np.cumsum([n for _, n in sorted(parts)])
            assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
            assert ends[-1] == 64 or number == len(used) - 1


def test_sequences_keep_the_mixture(documents, tokenizer):
    rows = [(i, "some words of text " * 20, "large" if i % 4 else "small") for i in range(80)]
    pieces = packing.pack(documents(rows), tokenizer, window=128).collect()
    small = {i for i, _, s in rows if s == "small"}
    last = max(p.sequence_id for p in pieces)
    for number in range(last - 2):
        share = sum(p.length for p in pieces if p.sequence_id == number and p.doc_id in small) / 128
        assert abs(share - 0.25) < 0.02
    whole = packing.sequences(packing.pack(documents(rows), tokenizer, window=128)).collect()
    assert sum(len(s.ids) // 4 for s in whole) == sum(p.length for p in pieces)


def test_many_small_sources_are_spread_evenly(documents, tokenizer):
    rows = [(i, "some words of text", f"s{i // 4}" if i >= 4 else None) for i in range(1200)]
    pieces = packing.pack(documents(rows), tokenizer, window=64).where("start = 0").collect()
    order = [p.doc_id for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))]
    assert sorted(order) == list(range(1200))
    for quarter in range(4):  # each source has four documents, one for each quarter of the sequences
        assert len({i // 4 for i in order[quarter * 300:(quarter + 1) * 300]}) >= 298


def test_empty_table_packs_and_writes_nothing(documents, tokenizer, tmp_path):
    assert packing.pack(documents([]), tokenizer).count() == 0
    files = token_files.write_token_files(documents([]), str(tmp_path), tokenizer)
    assert token_files.read_token_files(files).count() == 0


def test_token_files_round_trip(documents, tokenizer, tmp_path):
    rows = [(i * 7 % 12, t) for i, t in enumerate(TEXTS)]
    files = token_files.write_token_files(documents(rows), str(tmp_path), tokenizer, length=16)
    found = sorted(token_files.read_token_files(files).collect())
    texts, start = dict(rows), 0
    for row in found:
        ids = plain_ids(tokenizer, texts[row.doc_id], 2)
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert len(found) == len(rows)
    first = files.orderBy("part").first()
    ids, mask = token_files.SequenceFile(first.path).sequence(first.n_sequences - 1)
    assert len(ids) == len(mask) == 16 and sum(mask.to_pylist()) == (first.n_tokens - 1) % 16 + 1
