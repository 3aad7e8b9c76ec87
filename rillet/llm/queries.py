"""Corpus queries over the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each takes ``(spark, tables_dir)``, reads ``<tables_dir>/<table>.parquet`` and returns a
DataFrame over the whole table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rillet.llm import (
    decontamination,
    grading,
    licenses,
    merkle,
    mixing,
    pivot_search,
    quality_rules,
    set_join,
    sharding,
    token_alignment,
    toxicity,
)
from rillet.llm.storage import new_folder
from rillet.llm.token_files import read_token_files, write_token_files

SHARDS = 24
# Sources take these weights in turn.
SOURCE_WEIGHTS = [5, 2, 1]
MOST_COPIES = 3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a random order of the corpus, 24 equal shards."""
    placed = sharding.shuffled_shards(_table(spark, tables_dir, "documents"), SHARDS)
    text = F.col("doc.text")
    return placed.select(
        "doc.doc_id", sharding.document_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of weighted sources takes from each document."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    planned = mixing.plan_mix(docs, F.col("words"), SOURCE_WEIGHTS, MOST_COPIES)
    return planned.select("doc.doc_id", "size", "source_size", "target",
                          (F.col("copies") * F.col("size")).alias("taken"), "copies")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return set_join.similar_documents(_table(spark, tables_dir, "documents"), words=3, percent=90)


def _held_out(doc_id: Column) -> Column:
    """Whether a label is kept from training: a fifth of all ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def text_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether it's good enough to keep."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return keep_by_grade(docs, _table(spark, tables_dir, "labels")).select(
        "doc.doc_id", "expected_grade", "good_probability", "keep")


def keep_by_grade(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade ``docs`` by a model of ``labels`` and mark those to keep.

    Ratings are 0 for poor text, 1 for good but toxic text and 2 for good and clean text; labels without
    either mark don't count. A document is kept if it likelier than not has good quality.
    """
    rating = F.when(F.col("quality").isNotNull() & F.col("toxic").isNotNull(),
                    F.when(F.col("quality") == 0, 0).otherwise(2 - F.col("toxic")))
    model = grading.fit_grades(docs, labels, rating)
    good = F.element_at("tails", 1)
    return grading.graded(docs, model).select("doc", "expected_grade", good.alias("good_probability"),
                                              (good >= 0.5).alias("keep"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` rows took no part in training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(~_held_out(F.col("doc_id")))
    model = toxicity.fit_toxicity(docs, labels, F.col("toxic"))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with each item and how much of it they hold."""
    return decontamination.leaked_items(_table(spark, tables_dir, "documents"),
                                        _table(spark, tables_dir, "benchmark"))


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return a digest per document.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = Path(folder, "byte_bpe_50k.json").read_text(encoding="utf-8")
    path = new_folder(spark, "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten rows of highest inner product for every hundredth embedding, in integers."""
    component = lambda x: F.floor(x.cast("double") * 1024)
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = _table(spark, tables_dir, "embeddings").where(usable).select(
        "vec_id", F.transform("embedding", component).alias("vector"))
    return pivot_search.top_inner_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in documents, with their differences from the usual wording."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the hash tree of the corpus, and a test of its proof.

    Half of the documents are tested on a copy that has lost its line breaks; only those that have any fail.
    """
    docs = _table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    held = docs.select("doc_id", "source", merkle.row_digest(*map(F.col, fields), F.col("text")).alias("digest"),
                       merkle.row_digest(*map(F.col, fields), text).alias("tested"))
    placed = merkle.merkle_proofs(held, F.col("digest"))
    folded = merkle.root_from(F.col("doc.tested"), F.col("proof"))
    return placed.select("doc.doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof_text(F.col("proof")), 256)
                         .alias("proof_sha256"), folded.alias("folded_root")).withColumn(
                             "verified", F.col("folded_root") == F.col("root"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual these matches are.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    pieces = (folder / "piece_bpe_32k.model").read_bytes()
    aligned = token_alignment.aligned_tokens(
        _table(spark, tables_dir, "documents"), (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"),
                                            SentencePieceProcessor(model_proto=pieces).get_piece_size())


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of every document, the rules that it fails, and whether it's good enough to keep."""
    ledger = quality_rules.rule_ledger(_table(spark, tables_dir, "documents"))
    return (ledger.withColumn("base_failed", ~quality_rules.passes(quality_rules.BASE_POLICY))
            .withColumn("kept", quality_rules.passes(quality_rules.PROSE_POLICY)))
