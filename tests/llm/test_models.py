import datetime
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from cirrus.llm import crf, language, ngram_model, pseudonyms, toxicity
from tests.llm.conftest import ODD_ROWS

# Invented words of two invented languages.
WORDS = {"xx": ["kala", "kami", "kasu", "katolo"], "yy": ["brend", "brust", "brolk", "bris"]}


def test_marginals_match_all_labellings():
    chance = np.random.default_rng(1)
    scores, start, moves = chance.normal(size=(7, 3)), chance.normal(size=3), chance.normal(size=(3, 3))
    first = np.array([1, 0, 0, 0, 1, 0, 0], dtype=bool)
    weight = np.zeros((7, 3))
    for path in itertools.product(range(3), repeat=7):
        total = sum(scores[i, k] + (start[k] if first[i] else moves[path[i - 1], k]) for i, k in enumerate(path))
        for i, k in enumerate(path):
            weight[i, k] += math.exp(total)
    expected = weight / weight.sum(axis=1, keepdims=True)
    for width in (2, 3, 256):
        assert np.allclose(crf.Chains(scores, first, start, moves, width).marginals(), expected)


def test_languages_of_mixed_and_empty_texts(spark, odd_docs, no_docs):
    chance = random.Random(3)
    rows = [(i, " ".join(chance.choices(WORDS[l], k=30)), l) for i, l in enumerate(["xx", "yy"] * 30)]
    tagger = language.train_language_tagger(spark.createDataFrame([*rows, (99, None, "xx"), (98, "kala", None)], "doc_id long, text string, lang string"))
    texts = ["Katolo kalami kasu kala brust brend kala", "kala kami kasu kamu brilk brust brend brosk brond", "12 !", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(language.language_of(tagger, "text").alias("l")).select("l.*").collect()
    assert [r["lang"] for r in found] == ["xx", "yy", "und", "und"]
    assert found[1]["run_langs"] == ["xx", "yy"] and found[1]["run_starts"] == [0, 4] and found[3]["score"] == 0
    untrained = language.train_language_tagger(no_docs.selectExpr("doc_id", "text", "source as lang"))
    assert {r[0]["lang"] for r in odd_docs.select(language.language_of(untrained, "text")).collect()} == {"und"}


def test_toxic_words_are_learned_and_marked(spark, odd_docs, no_docs):
    chance = random.Random(4)
    vocabulary = ["".join(chance.choices("aeioulmnrst", k=5)) for _ in range(400)]
    rows, labels = [], []
    for i in range(240):
        words = chance.choices(vocabulary, k=40)
        if i % 4 == 0:  # "grobznak" stands for an insult
            words[chance.randrange(40)] = "grobznak"
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.ToxicityModel.fit(docs, spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int"))
    new = spark.createDataFrame([(1, "alone a GROBZNAK here"), (2, "nothing here"), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r["toxicity"] for r in model.score(new).collect()}
    assert found[1]["score"] > 0.7 > 0.3 > found[2]["score"] == found[3]["score"]
    assert (found[1]["starts"], found[1]["ends"]) == ([8], [16])
    assert model.score(odd_docs).count() == len(ODD_ROWS)
    unlabelled = toxicity.ToxicityModel.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert unlabelled.score(no_docs).count() == 0 and {r["toxicity"]["score"] for r in unlabelled.score(new).collect()} == {0.0}


def test_scores_keep_the_share_of_toxic_labels_in_a_small_sample(spark):
    chance = random.Random(6)
    vocabulary = ["".join(chance.choices("aeioulmnrst", k=5)) for _ in range(400)]
    rows = []
    for i in range(1200):
        words = chance.choices(vocabulary, k=30)
        if i % 20 == 0 or i % 10 == 1:  # all 60 toxic documents and 120 clean ones say "grobznak", which stands for an insult
            words[chance.randrange(30)] = "grobznak"
        rows.append((i, " ".join(words), int(i % 20 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.ToxicityModel.fit(docs, docs.select("doc_id", "toxic"), documents=60)
    score = model.score(spark.createDataFrame([("alone a grobznak here",)], "text string")).first()["toxicity"]["score"]
    assert 0.15 < score < 0.6


# Personal data made up for the test.
PERSONAL = "Call +1 (743) 555-3824 or ann.lee7@mail3.example.com, card 4539 1488 0343 6467, no. 9807915762804490, born 1980-02-29, at 10.0.0.7, key 2abc3ff2ca8fb1e4c565a0eb63815530a948bdde, id 123-45-6789, v1.2.3, 2023-13-45."


def test_pseudonyms_keep_format_link_and_turn_back():
    there, back = pseudonyms.Permutation(b"key"), pseudonyms.Permutation(b"key", back=True)
    new, kinds, starts = pseudonyms.replace_personal(PERSONAL, there)
    assert kinds == ["phone", "email", "number", "date", "address", "secret", "security"]
    assert pseudonyms.replace_personal(new, back)[0] == PERSONAL
    card = new[starts[2] : starts[2] + 19]
    assert card[4] == " " and pseudonyms.luhn_valid(card.replace(" ", "")) and card not in PERSONAL
    assert "no. 9807915762804490" in new
    assert new.endswith("v1.2.3, 2023-13-45.") and new.startswith("Call +1 (") and "@" in new
    assert pseudonyms.replace_personal("Again 1980-02-29", there)[0].split()[1] == new[starts[3] : starts[3] + 10]
    assert pseudonyms.replace_personal(PERSONAL, pseudonyms.Permutation(b"other"))[0] != new


def test_numbers_are_not_joined_with_what_follows():
    there, back = pseudonyms.Permutation(b"key"), pseudonyms.Permutation(b"key", back=True)

    def new(text):
        changed = pseudonyms.replace_personal(text, there)[0]
        assert pseudonyms.replace_personal(changed, back)[0] == text
        return changed

    # Numbers made up for the test.
    for card in ("4539148803436467", "4539 1488 0343 6467", "4539-1488-0343-6467", "3782 822463 10005"):
        alone = new(card)
        assert alone != card and pseudonyms.luhn_valid("".join(c for c in alone if c.isdigit()))
        for after in (" 12/27", " 123", " 1234", " 2019 2020"):
            assert new(card + after) == alone + after
    assert new("4539 1488 0343 6467").replace(" ", "") == new("4539148803436467")
    for clean in ("2019 2020 2021", "2019 2020 2021 2022", "10 20 30 40 50 60", "DE88 3704 0044 0532 0130 00", "123456789", "1700000000", "1700000000002", "9780306406157", "4539148803436468"):
        assert new(clean) == clean
    for personal in ("743-555-3824", "06 12 34 56 78", "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "4222222222222"):
        assert new(personal) != personal
    assert new("+1 (826) 555-4081 190.137.223.204").startswith(new("+1 (826) 555-4081") + " ")


def test_dates_with_the_month_first_are_replaced_and_turn_back():
    there, back = pseudonyms.Permutation(b"key"), pseudonyms.Permutation(b"key", back=True)
    # Dates made up for the test.
    for date in [f"12/{day}/19{year}" for day in range(13, 32) for year in (55, 80)] + ["25/12/1980", "05/06/1980", "02/29/1980"]:
        new, kinds, _ = pseudonyms.replace_personal(date, there)
        assert new != date and kinds == ["date"] and pseudonyms.replace_personal(new, back)[0] == date
    assert pseudonyms.replace_personal("02/30/1980 13/13/1980", there)[1] == []


def test_one_value_has_one_pseudonym_in_all_notations():
    there, back = pseudonyms.Permutation(b"key"), pseudonyms.Permutation(b"key", back=True)

    def new(text):
        changed, kinds, _ = pseudonyms.replace_personal(text, there)
        assert len(kinds) == 1 and pseudonyms.replace_personal(changed, back)[0] == text
        return changed

    day = datetime.date(1970, 1, 1)
    while day.year < 1972:
        other = datetime.date.fromisoformat(new(day.isoformat()))
        notations = ["{0.day:02}.{0.month:02}.{0.year}", "{0.day}/{0.month}/{0.year}", "{0.day} {0:%B} {0.year}", "{0:%B} {0.day}, {0.year}", "{0:%d/%m/%y}"]
        if day.day > 12:
            notations += ["{0.month}/{0.day}/{0.year}", "{0:%m/%d/%y}"]
        for notation in notations:
            assert new(notation.format(day)) == notation.format(other)
        day += datetime.timedelta(days=1)
    # Numbers made up for the test.
    phones = {"".join(c for c in new(p) if c.isdigit())[-10:] for p in ("(743) 555-3824", "743.555.3824", "743-555-3824", "+1 743 555 3824", "+1 (743) 555-3824")}
    assert len(phones) == 1 and phones != {"7435553824"}
    assert new("gb29 nwbk 6016 1331 9268 19").upper() == new("GB29 NWBK 6016 1331 9268 19")


@pytest.mark.parametrize("size", [2, 10, 37, 1000])
def test_every_size_is_permuted(size):
    there, back = pseudonyms.Permutation(b"k"), pseudonyms.Permutation(b"k", back=True)
    values = [there(v, size, "t") for v in range(size)]
    assert sorted(values) == list(range(size)) and [back(v, size, "t") for v in values] == list(range(size))


def test_pseudonyms_of_odd_rows(odd_docs, no_docs):
    rows = odd_docs.select("text", pseudonyms.pseudonymized("text", b"k").alias("p")).collect()
    assert all(r["p"]["text"] == (r["text"] or "") for r in rows)
    assert no_docs.select(pseudonyms.pseudonymized("text", b"k")).count() == 0


@pytest.mark.parametrize("frequent_words", [1_000_000, 3])
def test_word_counts_are_exact_and_scores_follow_the_corpus(spark, odd_docs, no_docs, frequent_words):
    model = ngram_model.NgramModel.fit(odd_docs.where("doc_id <> 9"), frequent_words=frequent_words)
    counts = Counter()
    for doc_id, text, _ in ODD_ROWS:
        if doc_id not in (9, None):
            counts.update([*(text or "").encode().lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter()
    for doc_id, text, _ in ODD_ROWS:
        tokens = [*(text or "").encode().lower().split(), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        expected[doc_id, len(tokens), sum(t in counts for t in tokens), total, round(base, 4)] += 1
    found = model.score(odd_docs, "doc_id").collect()
    assert Counter((r[0], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in found) == expected
    assert all(r["score"] < 0 for r in found) and model.score(no_docs, "doc_id").count() == 0


def test_pairs_seen_once_raise_the_score(spark):
    model = ngram_model.NgramModel.fit(spark.createDataFrame([("a b c d e f",), ("x y x y x y",)], "text string"))
    asked = spark.createDataFrame([(1, "a b c d e f"), (2, "a d b f c e")], "doc_id long, text string")
    known, shuffled = (r["score"] for r in model.score(asked, "doc_id").orderBy("doc_id").collect())
    assert known > shuffled + 1


@pytest.mark.parametrize("max_bits", [1 << 30, 1 << 18])
def test_scores_match_exact_counts_whatever_the_bound_of_the_filter(spark, max_bits):
    chance = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [" ".join(vocabulary[int(3000 * chance.random() ** 3)] for _ in range(100)) for _ in range(400)]
    words, pairs = Counter(), Counter()
    for text in texts:
        tokens = [None, *text.split(), None]
        words.update(tokens[1:])
        pairs.update(itertools.pairwise(tokens))
    tokens, size = words.total(), words.total() + 0.1 * (len(words) + 1)
    paired = sum(n for n in pairs.values() if n > 1) / tokens
    assert sum(n.bit_length() for n in [*words.values(), *pairs.values()]) * ngram_model.BITS_PER_ENTRY > 1 << 18

    def estimate(n):
        return 0.75 * 2 ** n.bit_length() - 0.5 if n else 0.0

    def exact(text):
        total = 0.0
        for before, word in itertools.pairwise([None, *text.split(), None]):
            alone = min(1.0, (estimate(words[word]) + 0.1) / size)
            follows = min(1.0, estimate(pairs[before, word]) / max(estimate(words[before]), 1.0))
            total += math.log10((1 - paired) * alone + paired * follows if words[before] else alone)
        return total

    asked = [*texts[:20], *(" ".join(chance.choices([*vocabulary, "unseen"], k=50)) for _ in range(20)), "unseen w1 unseen w2", "", texts[0]]
    model = ngram_model.NgramModel.fit(spark.createDataFrame([(t,) for t in texts], "text string"), max_bits=max_bits)
    assert (model.held > 1) == (max_bits == 1 << 18)
    found = model.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), "doc_id").collect()
    # About one lookup in a hundred finds one entry too many, which adds little to a score.
    expected = {i: exact(t) for i, t in enumerate(asked)}
    scores = {r["doc_id"]: r["score"] for r in found}
    assert scores == pytest.approx(expected, rel=0.06) and sum(scores.values()) == pytest.approx(sum(expected.values()), rel=0.01)


def test_scores_are_never_above_zero(spark):
    model = ngram_model.NgramModel.fit(spark.createDataFrame([("a " * 1024,)], "text string"))
    assert model.score(spark.createDataFrame([("a a a a",), ("b",)], "text string")).where("score > 0").isEmpty()


def test_filter_grows_up_to_its_bound(spark):
    entries = spark.createDataFrame([(5, 1)], "key long, powers int")
    sizes = [64 * len(ngram_model._build_filter(entries, n, max_bits).words) for n, max_bits in [(25_000, 1 << 19), (25_000, 1 << 20), (99_000, 1 << 19), (99_000, 700_000), (0, 1 << 20)]]
    assert sizes == [1 << 19, 1 << 19, 1 << 19, 1 << 19, 1 << 18]


def test_filter_never_underestimates():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 5000).astype(np.uint64) * np.uint64(2)
    words, powers = np.zeros(1 << 11, dtype=np.uint64), np.arange(5000) % 5 + 1
    table = ngram_model.CountFilter(words)
    for power in range(1, 6):
        chosen = keys[powers >= power]
        np.bitwise_or.at(words, (chosen >> table.shift).astype(np.int64), table.masks(chosen, power))
    found = table.powers(keys)
    assert (found >= powers).all() and (found == powers).mean() > 0.9
    assert (table.powers(keys + np.uint64(1)) == 0).mean() > 0.9
