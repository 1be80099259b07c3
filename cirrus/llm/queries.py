"""The corpus operators applied to the whole ``documents`` table of a data folder."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm import bpe, collocations, digest_index, language, licences, mixing, ngram_model, pseudonyms, quality_rules, simhash, sketches, toxicity
from cirrus.sources.tables import fresh_path, load

TOXIC_FROM = 0.7


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents")


def fold(folds: int) -> Column:
    """A document's part of a fixed split; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data, and the kind and start of each.

    The key is the setting ``spark.cirrus.pseudonymKey``. Without it a fresh one is drawn, so
    pseudonyms link documents within this run only and cannot be turned back.
    """
    key = (spark.conf.get("spark.cirrus.pseudonymKey", None) or secrets.token_hex(16)).encode()
    rows = documents(spark, data_dir).select("doc_id", "lang", "source", pseudonyms.pseudonymized("text", key).alias("p"))
    return rows.select("doc_id", "p.text", "lang", "source", "p.kinds", "p.starts")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = documents(spark, data_dir)
    tagger = language.train_language_tagger(docs.where(fold(3) != 1).select("doc_id", "text", "lang"))
    rows = docs.select("doc_id", (fold(3) == 1).alias("held_out"), language.language_of(tagger, "text").alias("l"))
    return rows.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.run_langs", "l.run_starts")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat a text, judged with a new digest index."""
    index = digest_index.DigestIndex(spark, fresh_path(spark, "digest-index"))
    found = index.add(documents(spark, data_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with fingerprints of three-word shingles within two bits."""
    found = simhash.near_duplicates(documents(spark, data_dir), words=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licences.scan_licences(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "licences.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mixture of all sources at weights 3, 1, 2 takes from each document."""
    mixture = mixing.mix_sources(documents(spark, data_dir), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixture.documents.select("doc_id", "size", "source", "source_size", "target", "taken")


def edited_document_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike the fingerprints of each document, its edited text and the next document are."""
    found = sketches.compare_edited(documents(spark, data_dir))
    edited = F.sha2("edited_text", 256).alias("edited_sha256")
    return found.select("doc_id", "n_chars", edited, "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = load(spark, data_dir, "labels").select("doc_id", "toxic").where(fold(3) != 1)
    found = toxicity.ToxicityModel.fit(docs, labels).score(docs).select("doc_id", (fold(3) == 1).alias("held_out"), "toxicity.*")
    return found.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "starts", "ends")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    docs = documents(spark, data_dir).select("doc_id", "text", (fold(10) == 0).alias("held_out"))
    return ngram_model.NgramModel.fit(docs.where("not held_out")).score(docs, "doc_id", "held_out")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    codec = bpe.BytePairCodec(spark)
    rows = documents(spark, data_dir).select("doc_id", codec.encode("text").alias("ids"))
    decoded = rows.select("doc_id", "ids", codec.decode("ids").alias("decoded"))
    return decoded.select("doc_id", bpe.token_count("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, counted over all documents."""
    return collocations.collocations(documents(spark, data_dir), threshold=10, top=2000)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass all quality rules, with the measures behind the plainest of them."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = docs.select("doc_id", quality_rules.QualityCascade.fit(docs).judge("text", measures).alias("q"))
    failed = F.expr("q.n_words < 20 OR 100 * q.n_repeat_words > 30 * q.n_words").alias("base_failed")
    return judged.select("doc_id", *(f"q.{name}" for name in measures), failed, "q.kept", F.col("q.failed").alias("failed_rule"))
