from pyspark.sql import functions as F

import corpus_pipeline
from cirrus.llm import licences, toxicity


def test_stages_pass_documents_on(spark, data_root):
    docs = corpus_pipeline.documents(spark, f"{data_root}/sf0.001")
    encoded = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert 0 < encoded.select("doc_id").distinct().count() < docs.count()
    assert encoded.where("n_tokens = 0 or length(token_ids) <> 4 * n_tokens").count() == 0


def test_filters_return_the_columns_they_were_given(spark, odd_docs, data_root):
    # Columns named like the operators' own, with a value for each row.
    names = ["row", "_row", "_row_key", "slot", "_slot", "_slots", "_times", "tags", "_tags", "toxicity", "_toxicity", "licences"]
    docs = odd_docs.select("*", *[F.concat(F.lit(name), F.xxhash64("doc_id", "text")).alias(name) for name in names])
    given = {tuple(row) for row in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, f"{data_root}/sf0.001")
        rows = [tuple(row) for row in left.collect()]
        assert left.columns == docs.columns and set(rows) <= given
        kept[name] = sorted((row[0] for row in rows), key=repr)
    assert kept["toxicity"] == sorted((row["doc_id"] for row in odd_docs.collect()), key=repr)
    # Texts that are equal but for white space count as exact copies; null ones as empty.
    assert kept["exact dedup"] == [1, 3, 5, 6, 7, 8, 9]
    assert kept["near dedup"] == [1, 3, 6, 8, 9]
    assert set(kept["mixing"]) <= {1, 2, 6, 7, 8, 9, None}


def test_scores_replace_a_column_of_their_name(spark, odd_docs):
    docs = odd_docs.withColumn("licences", F.lit("old")).withColumn("toxicity", F.lit("old"))
    assert licences.scan_licences(docs).select("licences.n_words", "toxicity").where("toxicity = 'old'").count() == docs.count()
    model = toxicity.ToxicityModel.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.score(docs).columns == docs.columns
