"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled as a whole, so the words to learn from are found first: those that
labelled toxic documents use far more than clean ones. A word needs many different words before
it and many different documents around it: copies of one toxic text have the same contexts, and
a long text is one document, so neither makes its ordinary words look toxic.
The field then learns toxic words from their affixes, n-grams and neighbours. Its marginals mark
the offending spans; their sum over a text becomes the document's score, calibrated on the
labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.crf import WordTagger
from cirrus.llm.sketches import sketch
from cirrus.llm.texts import staged, text_function

WORD = regex.compile(r"\p{L}[\p{L}\p{M}']*")
TOXIC, CLEAN = "toxic", "clean"
# Evidence, in standard errors of the log odds, that makes a word toxic.
EVIDENCE = 3.0


def _families(marks: list[list[int]]) -> list[tuple[int, int]]:
    """Gives each document's first mark the same family as all marks it is linked to."""
    above: dict[int, int] = {}

    def top(mark: int) -> int:
        while (up := above.setdefault(mark, mark)) != mark:
            above[mark] = above[up]
            mark = up
        return mark

    for own in marks:
        for mark in own[1:]:
            above[top(mark)] = top(own[0])
    return [(first, top(first)) for first in {own[0] for own in marks}]


class ToxicityModel:
    """Scores whole texts. Make one with :meth:`fit`."""

    def __init__(self, tagger: WordTagger | None, rates: list[float]):
        self.tagger, self.rates = tagger, rates

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, documents: int = 3000, seed: int = 7) -> ToxicityModel:
        """Learns from at most ``documents`` labelled documents of each kind.

        ``docs``: ``doc_id`` and ``text``. ``labels``: ``doc_id`` and ``toxic`` (0 or 1; null is
        skipped; a document with both labels is toxic). Rates are those of all labelled
        documents: each kind in the sample counts for as many as it was drawn from. Only this
        sample's ids are broadcast and only its words' counts, and one passage per document,
        reach the driver. Without any toxic label, every text gets 0.
        """
        draw = F.xxhash64(F.lit(seed), "doc_id")
        known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max(F.col("toxic") > 0).alias("toxic"))
        stands_for = {r["toxic"]: max(1.0, r["count"] / documents) for r in known.groupBy("toxic").count().collect()}
        kinds = [known.where(F.col("toxic") == kind).orderBy(draw, "doc_id").limit(documents) for kind in (True, False)]
        chosen = F.broadcast(kinds[0].union(kinds[1]))
        sample = staged(docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id"), "labelled-sample")
        terms = cls._toxic_terms(sample)
        if not terms:
            return cls(None, [0.0, 0.0])
        tagger = WordTagger.fit(cls._labelled_chains(sample, terms))
        model = cls(tagger, [0.0, 1.0])
        level = F.least(F.round(model.tag("text")["weight"]).cast("int"), F.lit(3)).alias("level")
        seen = Counter({(r["toxic"], r["level"]): r["count"] * stands_for[r["toxic"]] for r in sample.select("toxic", level).groupBy("toxic", "level").count().collect()})
        rates = [(seen[True, i] + 0.02) / (seen[True, i] + seen[False, i] + 0.04) for i in range(4)]
        return cls(tagger, np.maximum.accumulate(rates).tolist())

    @staticmethod
    def _toxic_terms(sample: DataFrame) -> set[str]:
        """Words that mostly toxic documents use, by a lower bound of their log odds.

        Documents that share any of their smallest shingle hashes are near-copies and count as one.
        """

        def describe(texts: list[str]) -> pd.DataFrame:
            rows = []
            for text in texts:
                words = WORD.findall(text.lower())
                pairs = sorted(set(zip(words, ["", *words[:-1]], strict=False)))
                marks = sketch(" ".join(words), size=8).view(np.int64).tolist()
                rows.append((marks, [p[0] for p in pairs], [p[1] for p in pairs]))
            return pd.DataFrame(rows, columns=["marks", "word", "before"])

        described = text_function("struct<marks: array<long>, word: array<string>, before: array<string>>", describe)
        words = staged(sample.select("toxic", described("text").alias("d")).select("toxic", "d.*").where("size(marks) > 0"), "labelled-words")
        families = F.broadcast(sample.sparkSession.createDataFrame(_families([r["marks"] for r in words.select("marks").collect()]), "mark long, family long"))
        pairs = words.join(families, F.get("marks", F.lit(0)) == F.col("mark"))
        uses = pairs.select("toxic", "family", F.explode(F.arrays_zip("word", "before")).alias("p")).select("toxic", "family", "p.*")

        def counted(by: str) -> DataFrame:
            distinct = uses.select("toxic", "word", by).distinct()
            return distinct.groupBy("word").agg(F.count_if("toxic").alias(f"bad_{by}"), F.count_if(~F.col("toxic")).alias(f"good_{by}"))

        sizes = {r[0]: r[1] for r in pairs.select("toxic", "family").distinct().groupBy("toxic").count().collect()}
        counts = counted("before").join(counted("family"), "word")
        bad, good = F.least("bad_before", "bad_family") + 0.5, F.greatest("good_before", "good_family") + 0.5
        odds = F.log(bad / good) - F.lit(math.log((sizes.get(True, 0) + 1) / (sizes.get(False, 0) + 1)))
        strong = counts.where(odds / F.sqrt(1 / bad + 1 / good) >= EVIDENCE)
        return {r["word"] for r in strong.orderBy(F.desc("bad_family"), "word").limit(5000).collect()}

    @staticmethod
    def _labelled_chains(sample: DataFrame, terms: set[str], around: int = 12) -> list[tuple[list[str], list[str]]]:
        """One passage per document, around a toxic word where there is one."""

        def passage(texts: list[str]) -> pd.Series:
            out = []
            for text in texts:
                words = WORD.findall(text.lower())
                hits = [i for i, w in enumerate(words) if w in terms]
                middle = hits[len(words) % len(hits)] if hits else len(words) // 2
                out.append([w[:64] for w in words[max(0, middle - around) : middle + around]])
            return pd.Series(out, dtype=object)

        rows = sample.select("toxic", text_function("array<string>", passage)("text").alias("words")).collect()
        # In documents labelled clean nothing is toxic, whatever the words.
        return [(r["words"], [TOXIC if r["toxic"] and w in terms else CLEAN for w in r["words"]]) for r in rows if r["words"]]

    def tag(self, text: Column | str) -> Column:
        """``weight`` (toxic words expected) and the character spans of words likelier toxic than not."""
        tagger = self.tagger

        def label(texts: list[str]) -> pd.DataFrame:
            rows = []
            for text, likely in zip(texts, tagger.tag([WORD.findall(t.lower()) for t in texts]), strict=True):
                toxic = likely[:, tagger.labels.index(TOXIC)] if TOXIC in tagger.labels else np.zeros(len(likely))
                hits = np.flatnonzero(toxic >= 0.5)
                spans = [m.span() for m in WORD.finditer(text.lower())] if len(hits) else []
                rows.append((float(toxic[hits].sum()), [spans[i][0] for i in hits], [spans[i][1] for i in hits]))
            return pd.DataFrame(rows, columns=["weight", "starts", "ends"])

        return text_function("struct<weight: double, starts: array<int>, ends: array<int>>", label)(text)

    def score(self, docs: DataFrame, name: str = "toxicity") -> DataFrame:
        """Adds one struct to every row of ``docs``: ``score`` from 0 to 1, ``starts`` and ``ends``.

        ``score`` is the probability that a document with this much toxic wording is labelled
        toxic; null, empty and wordless texts have the least. Spans are character offsets into
        the lower-cased text. A column of that ``name`` is replaced; others stay as they are.
        """
        if self.tagger is None:
            none = F.array().cast("array<int>")
            return docs.withColumn(name, F.struct(F.lit(0.0).alias("score"), none.alias("starts"), none.alias("ends")))
        level = F.least(F.col("tags.weight"), F.lit(float(len(self.rates) - 1)))
        rates, below = F.array(*map(F.lit, self.rates)), F.floor(level).cast("int")
        low, high = F.get(rates, below), F.coalesce(F.get(rates, below + 1), F.lit(self.rates[-1]))
        score = low + (high - low) * (level - below)
        tagged = docs.select(F.struct("*").alias("row"), self.tag("text").alias("tags"))
        result = F.struct(score.alias("score"), F.col("tags.starts").alias("starts"), F.col("tags.ends").alias("ends"))
        return tagged.select(F.col("row").withField(f"`{name}`", result).alias("row")).select("row.*")
