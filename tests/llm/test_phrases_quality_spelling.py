import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cirrus.llm import collocations, quality_rules, spelling
from tests.llm.conftest import ODD_ROWS

LOWER = str.maketrans(spelling.CAPITALS, spelling.CAPITALS.lower())


def plain_phrases(rows, threshold, covered=50):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(n))))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        for phrase, a in frequent.items():
            if len(phrase) == 2 and any(phrase in (p[:2], p[1:]) and 100 * b >= covered * a for p, b in frequent.items() if len(p) == 3):
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            yield lang, " ".join(phrase), a, f[phrase[:k]], f[phrase[k:]], totals[lang], score


@pytest.fixture
def chatter():
    """Made-up texts with a few phrases that keep coming back."""
    draw = random.Random(5)
    words = ["a", "B", "c", "dé", "e", "New", "york", "city", "東京", "\x1f"]
    rows = [(" ".join(draw.choices(words, k=60)).replace("e a", "e, a") + draw.choice(["", ".", "\nnew York City"]), draw.choice(["x", "y", None])) for _ in range(60)]
    return [*rows, (None, "x"), ("", None), (" \n\t", "z"), ("one two " * 40, "Und")]


def test_phrases_match_plain_counts(spark, chatter, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 2_000)
    docs = spark.createDataFrame(chatter, "text string, lang string").repartition(5)
    found = [tuple(r) for r in collocations.collocations(docs, threshold=6).collect()]
    assert sorted((lang, *rest) for lang, _, *rest in found) == sorted(plain_phrases(chatter, 6))
    for lang in {r[0] for r in found}:
        own = sorted(r[1:] for r in found if r[0] == lang)
        assert [r[0] for r in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda r: (-r[-1], -r[2], r[1].encode()))
    first = collocations.collocations(docs, threshold=6, top=2)
    assert sorted(map(tuple, first.collect())) == sorted(r for r in found if r[1] <= 2)


def test_texts_with_more_words_than_fit_a_key_are_counted_in_steps(monkeypatch):
    monkeypatch.setattr(collocations, "_ID_BITS", 4)
    words = [str(i % 11) for i in range(100)]
    found = Counter()
    for own, parts, counts in collocations._phrase_counts(" ".join(words).encode()):
        for phrase, n in zip(zip(*own[parts], strict=True), counts, strict=True):
            found[phrase] += n
    assert found == Counter(tuple(w.encode() for w in words[i : i + n]) for n in (1, 2, 3) for i in range(101 - n))


def test_summaries_keep_every_frequent_key():
    draw = np.random.default_rng(3)
    stream = np.concatenate([draw.integers(100, 50_000, 60_000), np.repeat(np.arange(40), 25)]).astype(np.uint32)
    draw.shuffle(stream)
    parts = [np.unique(part, return_counts=True) for part in np.array_split(stream, 30)]
    exact = Counter(stream.tolist())
    for slack in (1, 4):
        kept = set(collocations.frequent_keys(parts, 20, slack).tolist())
        assert {key for key, n in exact.items() if n >= 20} <= kept
        assert len(kept) <= slack * (len(stream) // 20 + 1) < len(exact)


def test_phrases_of_odd_and_empty_tables(spark, odd_docs, no_docs):
    docs = odd_docs.withColumnRenamed("source", "lang")
    found = {(r["lang"], r["phrase"]) for r in collocations.collocations(docs, threshold=2).collect()}
    assert ("a", "one two three") in found
    assert collocations.collocations(no_docs.withColumnRenamed("source", "lang")).count() == 0


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_plain_ones():
    draw = random.Random(2)
    texts = [text or "" for _, text, _ in ODD_ROWS] + ["x " * n for n in (7, 8, 9, 16)] + ["1 2 3 4 5 6 7 8 1 2 3 4 5 6 7 8"]
    texts += ["".join(draw.choices(["a ", "b ", "c\n", "#é ", "\x85", "\r", "<|>"], k=draw.randrange(200))) for _ in range(200)]
    for text in texts:
        taken = quality_rules.Measures(text)
        assert (taken.n_words, taken.word_chars, taken.n_symbols, taken.n_dup_lines, taken.n_repeat_words) == plain_measures(text)


def test_cheap_rules_that_reject_much_run_first():
    rejected = np.array([[1, 1, 0, 0], [1, 1, 0, 0], [1, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 0]], dtype=bool)
    # The second rule costs less than the first and rejects the same, so the first has nothing left to do.
    assert quality_rules.cascade_order(np.array([3.0, 2.0, 1.0, 0.1]), rejected) == [1, 2, 3, 0]


def test_verdicts_do_not_depend_on_the_order(spark, odd_docs, no_docs):
    good = " ".join(f"word{chr(97 + i % 26)} and{chr(97 + i % 23)}" for i in range(60))
    texts = [good, good.upper(), "$$ ".join(good.split()), good + "\nline" * 90, "1 " + " 22 333 ".join(good.split()), "same " * 50, None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for cascade in (quality_rules.QualityCascade(), quality_rules.QualityCascade(quality_rules.RULES[::-1]), quality_rules.QualityCascade.fit(docs)):
        assert [r[0] for r in docs.select(cascade.judge("text")["kept"]).collect()] == [True] + [False] * 6
    assert quality_rules.keep_good(odd_docs, cascade).columns == odd_docs.columns
    assert quality_rules.QualityCascade.fit(no_docs).rules == quality_rules.RULES
    assert quality_rules.keep_good(no_docs, cascade).count() == 0


def test_marked_documents_are_told_apart(spark, data_root):
    from cirrus.llm.queries import document_quality

    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    found = document_quality(spark, f"{data_root}/sf0.01").join(labels, "doc_id").where("not base_failed").groupBy("quality", "kept").count().collect()
    shares = {(r["quality"], r["kept"]): r["count"] for r in found}
    assert shares.get((0, False), 0) >= 0.9 * sum(n for (q, _), n in shares.items() if q == 0)
    assert shares[1, True] >= 0.98 * sum(n for (q, _), n in shares.items() if q == 1)


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def plain_variants(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))


@pytest.mark.parametrize("cell_words", [20, 20_000])
def test_variants_match_comparing_all_pairs(spark, cell_words):
    draw = random.Random(7)
    words = {"".join(draw.choices("abcéÀ", k=draw.choice([1, 5, 6, 7]))): draw.choice([5, 30, 200, 1100, 6000]) for _ in range(500)}
    words |= {"z" * 300: 9, "z" * 299 + "y": 60}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert sorted(map(tuple, spelling.spelling_variants(table, cell_words=cell_words).collect())) == sorted(plain_variants(words))


def test_words_are_runs_of_latin_letters(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([("Straße,STRAßE 1straße2", 1), ("Élever élever short", 2), (None, 3), ("", 4)], "text string, word int")
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs, fewest=1).collect()}
    assert found == {"straße": 3, "Élever": 1, "élever": 1}
    assert spelling.spelling_variants(spelling.word_counts(odd_docs)).count() == 0
    assert spelling.spelling_variants(spelling.word_counts(no_docs)).count() == 0
