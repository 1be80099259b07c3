"""From raw documents to token ids: clean, deduplicate, mix and encode a corpus.

Each stage takes the session, the documents the stage before it kept and the data folder, and
returns a data frame that is stored before the next stage reads it. All but the last return the
columns of the documents they were given. Null ids and texts, repeated rows, empty tables and
further columns are handled as the operators describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm import bpe, digest_index, mixing, simhash, texts, toxicity
from cirrus.llm.queries import TOXIC_FROM, documents
from cirrus.sources.tables import fresh_path, load


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are toxic by a model trained on all labels of the data folder."""
    labels = load(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.ToxicityModel.fit(docs, labels)
    scored = model.score(docs.select(F.struct("*").alias("row"), "text"))
    return scored.where(F.col("toxicity.score") < TOXIC_FROM).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each text."""
    index = digest_index.DigestIndex(spark, fresh_path(spark, "digest-index"))
    return texts.keep_rows(docs, index.add(docs).where("kept").select(texts.ROW_KEY))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    return texts.keep_rows(docs, simhash.near_duplicates(docs, words=3).where("kept").select(texts.ROW_KEY))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes and repeats documents so that the sources meet their target weights."""
    return mixing.apply_mixture(docs, mixing.mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2.0))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit integers) and their number for each document."""
    rows = docs.select("doc_id", "source", bpe.BytePairCodec(spark).encode("text").alias("token_ids"))
    return rows.select("doc_id", "source", bpe.token_count("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the documents of the data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = texts.staged(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
