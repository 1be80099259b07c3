from collections import Counter

import numpy as np
import pytest

from cirrus.llm import licences, mixing, sketches
from tests.llm.conftest import ODD_ROWS


def shingles(text):
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates_are_close_and_small_ones_exact():
    words = [f"v{i}" for i in range(6000)]
    a, b = " ".join(words[:4000]), " ".join(words[1000:6000])
    left, right = sketches.sketch(a), sketches.sketch(b)
    assert sketches.resemblance(left, right) == pytest.approx(len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)), abs=0.15)
    assert sketches.containment(left, right) == pytest.approx(0.75, abs=0.2)
    assert sketches.distinct_shingles(left) == pytest.approx(3996, rel=0.3)
    assert sketches.distinct_shingles(sketches.sketch("a b c d e f a b c d e f")) == 6
    both = sketches.sketch(a + "\n" + b)
    assert np.isin(sketches.merge(left, right), both).mean() > 0.9
    assert sketches.resemblance(sketches.sketch(""), sketches.sketch("")) == 1 and sketches.resemblance(left, sketches.sketch("")) == 0


def test_merged_sketches_equal_the_sketch_of_all(spark):
    parts = [("a", "one two three four five six"), ("a", "seven eight nine ten eleven"), (None, "x"), ("b", "")]
    rows = spark.createDataFrame([(k, sketches.to_text(sketches.sketch(t))) for k, t in parts], "source string, fingerprint string").repartition(3)
    found = {r["source"]: r["n_shingles"] for r in sketches.merge_sketches(rows, "source").collect()}
    assert found == {"a": 3.0, None: 1.0, "b": 0.0}


@pytest.mark.parametrize("chunks", [2, 8])
def test_edited_texts_take_from_the_next_document(spark, odd_docs, no_docs, chunks):
    found = sketches.compare_edited(odd_docs, chunks).collect()
    order = sorted(((i, t or "") for i, t, _ in ODD_ROWS), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    expected = Counter()
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        half = len(text) // 2
        expected[doc_id, len(text), text[: len(text) - half] + after[:half]] += 1
    assert Counter((r["doc_id"], r["n_chars"], r["edited_text"]) for r in found) == expected
    assert sketches.compare_edited(no_docs, chunks).count() == 0


def test_sources_meet_their_targets(odd_docs, no_docs):
    mixture = mixing.mix_sources(odd_docs, block_words=16)
    rows = mixture.documents.collect()
    assert len(rows) == len(ODD_ROWS) and all(r["taken"] <= 2 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, mixing.mix_sources(odd_docs, block_words=16).documents.collect()), key=repr)
    assert mixing.apply_mixture(odd_docs, mixture).columns == odd_docs.columns
    assert mixing.mix_sources(no_docs).documents.count() == 0


def test_documents_are_repeated_as_often_as_taken(spark):
    docs = spark.createDataFrame([(i, f"w{i} " * 40, "a" if i < 3 else "b") for i in range(40)], "doc_id long, text string, source string")
    mixture = mixing.mix_sources(docs, weights=(1, 1), share=1.0, most=5.0, block_words=16)
    expected = {r["doc_id"]: int(r["taken"] / r["size"] + 0.5) for r in mixture.documents.collect()}
    found = Counter(r["doc_id"] for r in mixing.apply_mixture(docs, mixture).collect())
    assert max(expected.values()) == 5 and found == Counter(expected)


def test_any_stretch_of_the_schedule_is_balanced(spark):
    rows = [(i, "w " * 50, "abc"[i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    schedule = mixing.mix_sources(docs, weights=(3, 1, 2), share=0.5, block_words=50).schedule
    first = schedule.where("slot < 60").groupBy("source").sum("n_words").collect()
    assert {s: n / 3000 for s, n in first} == pytest.approx({"a": 0.5, "b": 1 / 6, "c": 1 / 3}, abs=0.06)


def test_licences_are_found_where_whole_phrases_stand(spark, odd_docs, no_docs):
    texts = [
        "Under the MIT-License, or the Apache  License; mit license",
        "license mit general public. Licence",
        "GNU General Public License",
        "Redistribution and use in source and binary forms",
        "Permission is hereby granted, free of charge, to any person obtaining a copy. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: tuple(r["licences"]) for r in licences.scan_licences(docs).collect()}
    assert found[0] == (10, 3, 2, 8, "apache,mit", "apache,mit", 1.0)
    assert found[1] == (5, 0, None, None, "", "", 0.0)
    assert found[2] == (4, 1, 1, 1, "gpl", "gpl", 1.0)
    assert found[3][4:] == ("", "", 0.5)
    assert found[4][4:] == ("", "mit", 1.0)
    assert found[5] == (0, 0, None, None, "", "", 0.0)
    assert licences.scan_licences(odd_docs).count() == len(ODD_ROWS) and licences.scan_licences(no_docs).count() == 0
