import re

import numpy as np

import corpus_pipeline
from orderlens.llm import decontamination, licences, personal_data, toxicity

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Texts made up for these tests; the personal data in them belongs to nobody.
NOTICES = [
    None, "", "Under the MIT License!", "under the mit\n\nlicense under, the MIT (license)", "runder the mit license",
    "Apache License, Version 2.0 and CC BY-NC 4.0", "é under the mit license é", "apache license version 20",
    "SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND Apache-2.0\nmore text",
]


def test_licence_places_equal_a_word_by_word_search(documents):
    found = {r.doc_id: r for r in licences.find_licences(documents(list(enumerate(NOTICES)))).collect()}
    for i, text in enumerate(NOTICES):
        words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        places = [(k, label) for k in range(len(words)) for phrase, label in licences.COUNTED.items()
                  if words[k:k + len(phrase.split())] == phrase.split()]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((k for k, _ in places), default=None)
        assert row.last_word == max((k for k, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert found[8].labels == "apache-2,gpl-3,mit" and found[8].score == 0.1
    assert licences.find_licences(documents([])).count() == 0


def test_expressions_end_where_no_licence_is_named():
    text = "license-expression: see the file. License-Expression: MIT and see\nspdx-license-identifier: LicenseRef-Own or mit"
    _, _, _, labels, expressions, _ = licences.scan(text)
    assert labels == {"mit", "licenseref-own"} and expressions == ["mit and", "licenseref-own or mit"]
    long = "license-expression: mit " * 20_000
    assert sum(map(len, licences.scan(long)[4])) < 100_000


def test_expressions_respect_priority_and_survive_mistakes():
    value = {e: licences.evaluate(e) for e in (
        "mit or gpl-3.0 and cc-by-nc-4.0", "(mit or gpl-3.0) and cc-by-nc-4.0", "gpl-2.0 with classpath-exception-2.0",
        "((mit", "mit or", ") mit", "", "mit mit")}
    assert value["mit or gpl-3.0 and cc-by-nc-4.0"].restriction == 0.1
    assert value["(mit or gpl-3.0) and cc-by-nc-4.0"].restriction == 0.9
    assert value["gpl-2.0 with classpath-exception-2.0"] == licences.Licence(frozenset(["gpl-2"]), 0.35)
    assert value["((mit"] == value["mit or"] == value["mit mit"] == licences.Licence(frozenset(["mit"]), 0.1)
    assert value[") mit"] is None and value[""] is None


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(re.sub("[ -]", "", s)) <= 19 and checked(re.sub("[ -]", "", s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(re.sub("[^0-9]", "", s)) <= 15),
}


def checked(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def test_strict_spans_equal_the_plain_patterns():
    chance = np.random.default_rng(5)
    texts = ["4111 1111-1111 1111 é a@b.com.@c.de +1 (599) 555-3756", "1.2.3.4.5.6.7.8 001.2.3.256 0001.2.3.4", "a@@b.c x@y"]
    texts += ["".join(chance.choice(list("a@.1+ -(5é,"), 60)) for _ in range(3000)]
    texts += ["4111111111111111" + " " + t for t in texts[:50]]
    for text in texts:
        plain = [(kind, *m.span()) for kind, (pattern, good) in PLAIN.items() for m in re.finditer(pattern, text) if good(m[0])]
        assert personal_data.strict_spans(text) == plain


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "1." * 100_000, "+1 " * 100_000):
        personal_data.strict_spans(text)


def test_names_and_addresses_are_looked_up_and_judged(documents):
    # Persons and addresses made up for this test.
    rows = [(i, f"Dear customer Anna Meier {i}, we ship to 12 Long Street, London") for i in range(40)]
    rows += [(100 + i, "the Martin Luther Prize of 12 Old Road works") for i in range(40)] + [(200, "ask Dr. Brown, name him")]
    table = documents(rows)
    found = {r.doc_id: {s.kind for s in r.spans} for r in personal_data.find_personal_data(table).collect()}
    assert all(found[i] == {"address", "person"} for i in range(40)) and not any(found[100 + i] for i in range(40))
    texts = {r.doc_id: r.text for r in personal_data.masked(table).collect()}
    assert texts[3] == "Dear customer <person> 3, we ship to <address>, London" and texts[105] == rows[45][1]


def test_candidates_are_checked_against_many_strict_spans_fast():
    text = "a@b.com 555-234-1000 call " * 8_000
    model = personal_data.SpanModel({"contact": np.r_[1.0, np.zeros(12)]})
    found = personal_data.spans(text, model)
    assert len(found) == 16_000 and personal_data.spans("+1 555-234-1000", model) == [("phone", 0, 15)]


def test_votes_decide_on_loose_spans_and_masks_keep_columns(documents):
    rows = [(i, f"call me at 555-234-{1000 + i} or phone") for i in range(30)]
    rows += [(100 + i, f"order part 055-034-{1000 + i} model") for i in range(30)] + [(200, None), (201, ""), (202, "mail a@b.com!")]
    table = documents(rows)
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(table).collect()}
    assert all(found[i] == ["contact"] for i in range(30))
    assert not any(found[100 + i] for i in range(30)) and found[200] == found[201] == []
    masked = personal_data.masked(table)
    assert masked.columns == table.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[202] == "mail <email>!" and texts[200] is None and texts[0] == "call me at <contact> or phone"


ITEM = "Alice and her brother Robert buy 12 apples for 30 dollars and then they share the 12 apples with all of their friends"


def test_leaks_are_found_with_other_values_but_only_consistent_ones(documents, spark):
    other = ITEM.replace("Robert", "Thomas").replace("12", "17").replace("30", "45")
    mixed = other.replace("17", "18", 1).replace("45 dollars", "45 euros")
    rows = [(1, f"Before it. {ITEM} after"), (2, f"Before it. {other}. More"), (3, "nothing of the kind " * 9),
            (4, None), (5, ""), (6, ITEM[:60]), (7, f"{ITEM} {ITEM}"), (8, mixed)]
    benchmark = spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (None, "x"), (5, "two words")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(documents(rows), benchmark).collect()}
    assert {k for k in found if k[0] != 8} == {(1, 1), (2, 1), (7, 1)}
    assert found[1, 1].exact and not found[2, 1].exact
    kept = decontamination.without_leaks(documents(rows), benchmark)
    assert kept.columns == documents(rows).columns and {3, 4, 5, 6} <= {r.doc_id for r in kept.collect()} <= {3, 4, 5, 6, 8}
    assert decontamination.find_leaks(documents(rows), benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(documents([]), benchmark).count() == 0


def test_values_have_to_correspond(documents, spark):
    item = "add 4 to 4 then take 4 from 4 and again 4 with 4 until 4 meets 4 for good"
    numbers = iter(range(10, 99))
    other = re.sub("4", lambda _: str(next(numbers)), item)
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    rows = [(1, item.replace("4", "7")), (2, other)]
    assert [r.doc_id for r in decontamination.find_leaks(documents(rows), benchmark).collect()] == [1]


def test_copies_with_parallel_clauses_are_found(documents, spark):
    pages = [12, 15, 11, 19, 14, 18]
    clauses = [f"On day {i} she read {n} pages of the book." for i, n in enumerate(pages, 1)]
    item = " ".join(clauses[1:5])
    rows = [(1, f"Before it. {item} After it."), (2, " ".join(clauses)), (3, clauses[2]), (4, f"{item} {item}"),
            (5, " ".join(f"On day {i} she read {n} pages of the book." for i, n in ((7, 31), (8, 35), (9, 38), (10, 32))))]
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(documents(rows), benchmark).collect()}
    assert {i: r.exact for i, r in found.items()} == {1: True, 2: True, 4: True, 5: False}
    assert all(found[i].similarity == found[i].consistency == 1 for i in (1, 2, 4))


def test_names_at_sentence_starts_and_short_items_are_found(documents, spark):
    item = "Anna has 3 apples in her bag. Anna buys 5 more at the market. Anna eats 2 of them on the way."
    other = item.replace("Anna", "Peter").replace("3", "4").replace("5", "9")
    short = "Where do penguins live in winter"
    items = [(1, item), (2, short), (3, "Boiling point"), (4, "penguins"), (5, "Name 7 blue rivers")]
    rows = [(1, f"So it goes. {other} And on."), (2, f"they asked {short} and left"), (3, "the boiling point of tin"),
            (4, f"they said {item.lower()}"), (5, "please Name 7 blue rivers now"), (6, "boiling the point")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.exact for r in decontamination.find_leaks(documents(rows), benchmark).collect()}
    assert found == {(1, 1): False, (2, 2): True, (2, 4): True, (3, 3): True, (4, 1): True, (5, 5): True}


def test_toxicity_is_learned_and_tolerates_inserted_characters(documents, spark):
    chance = np.random.default_rng(6)
    common = ["".join(chance.choice(list("aeioulmnrst"), 5)) for _ in range(200)]
    rows = []
    for i in range(600):
        words = list(chance.choice(common, 30))
        if i % 4 == 0:  # a made-up word stands for an insult
            words[int(chance.integers(30))] = "gronkwuz"
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(500, None)], "doc_id bigint, toxic int")
    model = toxicity.fit(documents(rows), labels)
    scores = {r.doc_id: r.score for r in model.score(documents(rows + [(900, None), (901, ""), (902, "!? 12")])).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(400, 600))
    assert max(scores[i] for i in (900, 901, 902)) < 0.3
    spelled = model.scores([b"you gronk.wuz", b"you g r o n k w u z", b"you gronxkwuz", b"you GRONKWUZ"])
    assert (spelled > scores[401]).all() and spelled[[0, 1, 3]].min() > 0.5
    kept = model.keep_clean(documents(rows))
    assert kept.columns == documents(rows).columns and kept.count() == 450


def test_nothing_counts_as_toxic_for_lack_of_labels(documents, spark):
    rows = documents([(i, ("gronkwuz" if i % 2 else "word") + f" text {i}") for i in range(40)] + [(90, None)])
    odd = [(2 * i, 0) for i in range(12)] + [(2 * i + 1, 1) for i in range(12)]
    for some in (odd[:0], odd[:1], odd[11:13], odd[10:14], odd[:12], odd[12:], [(i + 500, i % 2) for i in range(40)]):
        labels = spark.createDataFrame(some, "doc_id bigint, toxic int")
        model = toxicity.fit(rows, labels)
        assert model.keep_clean(rows).count() == 41
        scores = model.scores([b"gronkwuz", b""])
        assert ((scores > 0) & (scores < 0.3)).all()
    silent = documents([(i, "? !") for i in range(40)])
    assert toxicity.fit(silent, spark.createDataFrame(odd, "doc_id bigint, toxic int")).keep_clean(silent).count() == 40


def test_pipeline_drops_all_that_counts_as_toxic(spark, tmp_path, monkeypatch):
    class Scored:
        def keep_clean(self, documents, below):
            return documents.where(f"score < {below}")

    spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(toxicity, "fit", lambda documents, labels: Scored())
    docs = spark.createDataFrame([(1, 0.1), (2, 0.29), (3, 0.3), (4, 0.45), (5, 0.9)], "doc_id bigint, score double")
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()} == {1, 2}
