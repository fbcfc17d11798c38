"""Corpus operators against brute force, exact round trips and held-out labels, on small rows built here."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from salestar.llm import (jobs, near_duplicates, passage_quality, personal_data, repeated_substrings, sentence_spans,
                          sentencepiece_codec, source_mixing, toxicity)

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], jobs.MODEL_NAME)
SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()


def prose(seed: int, words: int) -> str:
    """Invented sentences."""
    draw = random.Random(seed)
    text = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]
    for i in range(0, words, 9):
        text[i] = text[i].capitalize()
        text[i - 1] += "."
    return " ".join(text)


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts with exact copies, near copies, a shared passage, NULL, empty, repeated and long rows."""
    shared = prose(1, 60)
    near = prose(2, 200).split()
    near[50] = "changed"
    rows = [(1, prose(2, 200)), (2, prose(2, 200)), (3, " ".join(near)), (4, prose(3, 50) + " " + shared + " " + prose(4, 40)),
            (5, prose(5, 70) + " " + shared), (6, None), (7, ""), (8, "a" * 900), (9, prose(9, 20_000)), (9, prose(9, 20_000)),
            (None, "Short text."), (11, "é" * 150 + prose(6, 30))]
    return spark.createDataFrame([(i, t, "src", 0) for i, t in rows], "doc_id long, text string, source string, rank int")


def test_encoding_equals_the_library_and_decodes(spark, corpus):
    model, library = sentencepiece_codec.load(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    draw = random.Random(0)
    odd = ["".join(draw.choices("ab  the▁\n\t.éñ🎉中\x00<s>AT01", k=draw.randint(0, 50))) for _ in range(300)]
    docs = corpus.select("text").unionAll(spark.createDataFrame([(t,) for t in odd], "text string"))
    for row in sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model), model).collect():
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids)


def test_repeated_substrings_equal_brute_force(corpus):
    texts = [(r.doc_id, (r.text or "").encode()) for r in corpus.filter("length(text) < 5000 OR text IS NULL").collect()]
    counts = Counter(t[p:p + 50] for _, t in texts for p in range(len(t) - 49))
    want = []
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, dtype=bool)
        for p in range(len(text) - 49):
            if counts[text[p:p + 50]] > 1:
                gone[p:p + 50] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        want.append((doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    got = repeated_substrings.removal_summary(corpus.filter("length(text) < 5000 OR text IS NULL"), length=50).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_later_copy_of_a_passage_goes(corpus):
    got = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(corpus).collect()}
    assert got[4].sentences_removed == 0 and got[6].text is None and got[7].text == ""
    assert prose(1, 60)[20:] not in got[5].text and got[5].text.startswith(prose(5, 70)[:200])
    assert got[1].text == prose(2, 200) and got[2].text == ""


def test_repeated_runs_of_sentences_equal_brute_force(spark):
    draw = random.Random(3)
    stock = ["Yes.", "No!", "Der Hund sah die Katze und das Haus.", "Why?", "He said \"go.\"", "A line\n", "Last one...", "好。"]
    texts = [" ".join(draw.choices(stock, k=draw.randint(0, 12))) for _ in range(60)] + [None, "", "One. Two.", "One. Two."]
    rows = [(i // 2 if i < 20 else i, t, i, i) for i, t in enumerate(texts)] + [(63, "One. Two.", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc long, sentences_removed long")
    parts = {t: [p for p in re.split(r"(?<=[.!?] )(?=\S)|(?<=[.!?]\" )(?=\S)|(?<=\n )(?=\S)|(?<=。)(?=\S)", t)] for t in set(texts) if t}
    seen, gone = {}, {}
    for doc_id, text in sorted({r[:2] for r in rows if r[1]}, key=lambda r: r[0]):
        for start in range(len(parts[text]) - 2):
            run = tuple(" ".join(p.split()) for p in parts[text][start:start + 3])
            seen.setdefault(run, []).append((doc_id, text, start))
    got = sentence_spans.remove_repeated_spans(docs)
    assert got.columns == [*docs.columns, "sentences_removed_"]
    left = {(r.doc_id, r.doc): r for r in got.collect()}
    assert len(left) == len(rows)
    for places in seen.values():
        first = min(p[0] for p in places)
        keepers = {p[:2] for p in places if p[0] == first}
        keeper = min((p for p in places if p[0] == first), key=lambda p: p[2]) if len(keepers) == 1 else None
        for doc_id, text, start in places:
            if keeper and (doc_id, text, start) != keeper:
                gone.setdefault((doc_id, text), set()).update(range(start, start + 3))
    clear = {p[:2] for places in seen.values() if len({q[:2] for q in places if q[0] == min(x[0] for x in places)}) > 1 for p in places}
    for doc_id, text, number, _ in rows:
        if (doc_id, text) not in clear:  # of texts that share an id, either may come first
            lost = gone.get((doc_id, text), set())
            want = text and "".join(p for i, p in enumerate(parts[text]) if i not in lost)
            assert (left[doc_id, number].text, left[doc_id, number].sentences_removed_) == (want, len(lost))
    assert sentence_spans.remove_repeated_spans(docs.limit(0)).count() == 0


def test_long_passage_of_few_sentences_goes(spark):
    first, second, last = (" ".join(prose(seed, 25).replace(".", ",").split()) for seed in (11, 12, 13))
    pasted = f"{first}. {second}. {last}. "  # 75 words, made up like all texts here
    texts = ["It was " + pasted + "and so on.", "They said " + pasted + "but not here.", f"{last}.", "Two words. Of few.", "Two words. Of few."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.sentences_removed) for r in sentence_spans.remove_repeated_spans(docs).collect()}
    assert got == {0: (texts[0], 0), 1: (f"They said {first}. but not here.", 2), 2: ("", 1), 3: (texts[3], 0), 4: (texts[4], 0)}


def test_near_duplicate_classes(corpus):
    got = {r.doc_id: r.class_id for r in near_duplicates.label_classes(corpus).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, None: None, 11: 11}
    kept = near_duplicates.keep_first(corpus)
    assert kept.columns == corpus.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [1, 4, 5, 6, 8, 9, None, 11]))


def test_one_row_of_each_class_stays_where_ids_clash_or_are_missing(spark):
    near = lambda seed: prose(seed, 200).replace(prose(seed, 200).split()[50], "changed", 1)
    rows = [(7, prose(21, 200)), (8, near(21)), (7, prose(22, 200)), (9, near(22)), (None, prose(23, 200)), (None, near(23))]
    kept = near_duplicates.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["7", "7", "None"]
    assert {rows[0][1], rows[2][1]} < {r.text for r in kept}


def test_lines_repeated_often_do_not_hide_near_duplicates(spark):
    page = lambda i, last: prose(i, 60) + f" one two three four {last}" * 50
    rows = [(2 * i + j, page(100 + i, f"{last}{i}")) for i in range(20) for j, last in enumerate(("five", "six"))]
    classes = near_duplicates.label_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in classes} == {i: i - i % 2 for i in range(40)}


def test_signature_estimates_the_similarity():
    codes = near_duplicates.mix(np.concatenate([np.arange(1, 1001), np.arange(101, 1101)]).astype(np.uint64))
    one, two = near_duplicates.signatures(codes, np.repeat([0, 1], 1000), np.ones(2000), 2, 4096)
    assert abs((one == two).mean() - 900 / 1100) < 0.03


def test_mixing_follows_the_weights(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"),
                                      F.when(F.col("id") % 4 == 0, "a").when(F.col("id") % 4 == 1, None).otherwise("b").alias("source"))
    mixed = source_mixing.mix(rows, {"a": 2, None: 1, "b": 1})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == rows.columns
    for name, share in (("a", 0.5), (None, 0.25), ("b", 0.25)):
        assert abs(counts[name] / 20_000 - share) < 0.02
    assert source_mixing.mix(rows.limit(0)).count() == 0
    numbered = source_mixing.mix(rows.withColumn("copy_number", F.lit("own")), copy_number="copy_number")
    assert numbered.columns == [*rows.columns, "copy_number", "copy_number_"]


def test_personal_data_is_found_and_masked(spark):
    # Addresses and numbers are made up for this test.
    text = "é write to a.b@mail.example.com or 10.0.0.300, 10.0.0.30; card 4111 1111 1111 1111, call +1 (212) 555-0199."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    model = personal_data.train(docs)
    found = {r.doc_id: r.certain for r in personal_data.find(docs, model).collect()}
    assert found == {1: "email:11:31,ip:47:56,card:63:82,phone:89:106", 2: "", 3: ""}
    masked = {r.doc_id: r.text for r in personal_data.mask(docs, model).collect()}
    assert masked[1] == "é write to <EMAIL> or 10.0.0.300, <IP>; card <CARD>, call <PHONE>." and masked[2] is None


def test_spelled_out_addresses_are_masked_in_any_case(spark):
    # Addresses are made up for this test.
    spelled = ["ann [at] example [dot] com", "ben [AT] example [DOT] com", "CAT (At) EXAMPLE.COM"]
    docs = spark.createDataFrame([(i, f"Please contact {s} today.") for i, s in enumerate(spelled)]
                                 + [(9, "Mail dan@mail.example.com or eve@mail.example.com.")], "doc_id long, text string")
    for row in spelled:
        assert personal_data.possible_spans(row, []) == [(0, 0, len(row))]
    for kept in (docs, docs.filter("doc_id IN (1, 9)")):
        masked = [r.text for r in personal_data.mask(kept, personal_data.train(kept)).filter("doc_id < 9").collect()]
        assert set(masked) == {"Please contact <EMAIL> today."}


def test_surroundings_tell_spans_with_equal_votes_apart(spark):
    # Numbers are made up for this test.
    call = [f"Please call the desk on {code}212 555 0{i} today." for i in range(100, 160) for code in ("", "+1 ")]
    order = [f"Your order id was lot {code}212 555 0{i} today." for i in range(100, 160) for code in ("", "X")]
    docs = spark.createDataFrame([(t,) for t in call + order + [None, ""]], "text string")
    model = personal_data.train(docs)
    texts = ["desk on 212 555 0177 today", "was lot 212 555 0177 today"]
    spans = [personal_data.possible_spans(t, [])[0] for t in texts]
    assert len({personal_data.votes(t, *s, False) for t, s in zip(texts, spans)}) == 1
    one, other = (personal_data.probability(model, t, s) for t, s in zip(texts, spans))
    assert one > other + 0.2
    assert personal_data.train(docs.limit(0)) is None
    assert [r.text for r in personal_data.mask(docs.filter("text = ''"), None).collect()] == [""]


def test_classifiers_on_held_out_documents(spark):
    # Insults and shouting are made up for this test.
    bad = lambda i: " ".join(w.upper() + "!!" for w in prose(i, 80).split())
    rude = lambda i: prose(i, 40) + " you stupid idiot " + prose(i + 1000, 20)
    rows = [(i, bad(i) if i % 3 == 0 else rude(i) if i % 3 == 1 else prose(i, 80), float(i % 3 != 0), float(i % 3 == 1)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good double, rude double")
    train, test = docs.filter("doc_id < 400"), docs.filter("doc_id >= 400")
    quality = passage_quality.score(test, passage_quality.train(train, label="good")).collect()
    assert np.mean([(r.score >= 0.5) == (r.good == 1) for r in quality]) > 0.95
    toxic = toxicity.ToxicityModel(train, label="rude").score(test).collect()
    assert np.mean([(r.score >= 0.5) == (r.rude == 1) for r in toxic]) > 0.95


def test_many_near_copies_and_a_stranger(spark, monkeypatch):
    """Documents inside a bucket's largest group meet only the blocks of the others; the classes equal brute force."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    draw, base = random.Random(5), prose(20, 120).lower().split()
    texts = []
    for i in range(300):
        words = list(base)
        for _ in range(i % 4):
            words[draw.randrange(120)] = f"w{i}"
        texts.append(" ".join(words))
    for i in range(6):  # half the words in common with the copies: near each other, not to them
        texts.append(" ".join(base[:70] + prose(40, 60).lower().split()[:59] + [f"s{i}"]))

    def shingles(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.label_classes(docs).collect()} == dict(enumerate(group))

    for copies in (200, 400):  # one bucket: the copies and a stranger
        rows = [(1, i, 7 if i else 8, 10) for i in range(copies + 1)]
        grouped = spark.createDataFrame(rows, "bucket long, item long, component long, size long")
        met = near_duplicates.meeting_places(grouped)
        assert met.filter("component = 7").count() == copies
        assert met.filter("component = 8").count() == 1 + copies // 20


def test_one_near_duplicate_stays_whatever_the_columns_are_called(spark):
    names = ["item", "item_", "of_item", "first", "stays", "mark"]
    docs = spark.createDataFrame([(i, prose(1, 40), *range(6)) for i in range(3)] + [(9, prose(2, 40), *range(6))],
                                 ["doc_id", "text", *names])
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 9]
    assert near_duplicates.keep_first(docs.limit(0)).count() == 0
