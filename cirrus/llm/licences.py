"""Licence notices found by their rarest words and confirmed by whole phrases.

Every licence is described by key phrases. The two words of a phrase that fewest documents have
(the highest inverse document frequency in the scanned corpus) are looked up in a text with
their positions. Subtracting each word's place in the phrase gives the places where the phrase
may start; where both words agree on a start, the whole phrase is compared. Everything is one
projection over the texts, with built-in functions only.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMED = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Key phrases of each notice: a licence applies where all phrases of one of its notices stand.
NOTICES = [
    ("mit", ["permission is hereby granted free of charge to any person obtaining a copy", "the software is provided as is without warranty"]),
    ("apache", ["licensed under the apache license version 2 0"]),
    ("gpl", ["gnu general public license"]),
    ("lgpl", ["gnu lesser general public license"]),
    ("agpl", ["gnu affero general public license"]),
    ("mpl", ["mozilla public license"]),
    ("bsd", ["redistribution and use in source and binary forms", "redistributions of source code must retain the above copyright notice"]),
    ("isc", ["permission to use copy modify and or distribute this software for any purpose"]),
    ("epl", ["eclipse public license"]),
    ("unlicense", ["free and unencumbered software released into the public domain"]),
    ("cc", ["creative commons attribution"]),
]

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORDS), "")


def phrase_list() -> list[list[str]]:
    return [p.split() for p in dict.fromkeys([*NAMED, *(p for _, phrases in NOTICES for p in phrases)])]


def inverse_document_frequency(docs: DataFrame) -> dict[str, float]:
    """Of each word in any key phrase, over all documents. One row per such word is returned."""
    known = sorted({w for phrase in phrase_list() for w in phrase})
    # The empty string stands for the document itself, so that the same pass counts all of them.
    held = F.array_append(F.array_intersect(words_of(F.col("text")), F.array(*map(F.lit, known))), F.lit(""))
    counts = {r[0]: r[1] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    return {w: math.log((counts.get("", 0) + 1) / (counts.get(w, 0) + 1)) for w in known}


def scan_licences(docs: DataFrame) -> DataFrame:
    """Finds licence names and notices in every whole text.

    Adds to each row of ``docs``, whose other columns stay as they are, one struct ``licences``:
    ``n_words``, ``n_base`` (places where a licence is named), ``first_word`` and ``last_word``
    (smallest and largest such place, words counted from 0; null if none), ``base_labels``
    (named licences), ``labels`` (also those whose notice is complete) and ``score`` (the
    largest share of key phrases present of any notice, 1 if a licence is named). Labels are
    distinct, sorted and comma-joined; a text without any, null and empty ones among them, has
    empty labels and score 0. A column ``licences`` of ``docs`` is replaced. An empty table gives
    an empty one.
    """
    idf, phrases = inverse_document_frequency(docs), phrase_list()
    rare = {tuple(p): sorted(range(len(p)), key=lambda i: (-idf[p[i]], i))[:2] for p in phrases}
    looked_up = sorted({p[i] for p, places in rare.items() for i in places})
    words, hits = F.col("_words"), F.col("_hits")

    def starts(phrase: list[str]) -> Column:
        first, second = rare[tuple(phrase)]
        whole = F.array(*map(F.lit, phrase))

        def postings(at: int) -> Column:
            held = F.filter(hits, lambda i: F.get(words, i) == phrase[at])
            return F.transform(held, lambda i: i - F.lit(at))

        agreed = F.array_intersect(postings(first), postings(second))
        return F.filter(agreed, lambda s: (s >= 0) & (F.slice(words, F.greatest(s, F.lit(0)) + 1, len(phrase)) == whole))

    positions = F.transform(words, lambda w, i: F.when(w.isin(looked_up), i))
    found = F.struct(*[starts(p).alias(f"p{i}") for i, p in enumerate(phrases)])
    at = {" ".join(p): F.col(f"_found.p{i}") for i, p in enumerate(phrases)}
    named = F.flatten(F.array(*[at[p] for p in NAMED]))
    base = [F.when(F.size(at[p]) > 0, F.lit(label)) for p, label in NAMED.items()]
    shares = [(label, reduce(lambda a, b: a + b, [(F.size(at[p]) > 0).cast("double") for p in notice]) / len(notice)) for label, notice in NOTICES]
    complete = [F.when(share == 1, F.lit(label)) for label, share in shares]

    def joined(labels: list[Column]) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))))

    result = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.size(named).cast("long").alias("n_base"),
        F.array_min(named).cast("long").alias("first_word"),
        F.array_max(named).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(base + complete).alias("labels"),
        F.greatest(F.when(F.size(named) > 0, F.lit(1.0)).otherwise(0.0), *[share for _, share in shares]).alias("score"),
    )
    rows = docs.select(F.struct("*").alias("_row"), words_of(F.col("text")).alias("_words"))
    rows = rows.withColumn("_hits", F.array_compact(positions)).withColumn("_found", found)
    return rows.select(F.col("_row").withField("licences", result).alias("_row")).select("_row.*")
