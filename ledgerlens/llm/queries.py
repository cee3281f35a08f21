"""The training-data operators applied to the tables of a folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, language, mixing, packing, personal_data, sharding, toxicity, vector_search
from ledgerlens.llm.collocations import collocations
from ledgerlens.llm.domain_scoring import cross_entropy_difference
from ledgerlens.llm.hard_negatives import hard_negatives
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.repeated_passages import remove_repeated_passages
from ledgerlens.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _vocabulary() -> str:
    """The byte-level vocabulary's ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten-word windows of the benchmark, and the items concerned."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind and the positions of all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS],
        F.sha2(listed(of(*personal_data.BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 16 equal shards, their slots, and where a 17th shard would put them."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.place(docs, {"shard": sharding.even_tree(16), "grown_shard": sharding.even_tree(17)})
    return sharding.number_slots(placed).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of 1024, one row per piece with its place."""
    pieces = packing.tokenize(_table(spark, folder, "documents"), _vocabulary(), with_ids=False)
    return packing.pack(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest integer inner products of every twentieth embedding with all the others."""
    vectors = vector_search.quantized(_table(spark, folder, "embeddings"), 64)
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def _fold(count: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``count``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of the training."""
    docs = _table(spark, folder, "documents")
    found = language.identify(docs, language.train(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out of the training."""
    docs = _table(spark, folder, "documents")
    training = docs.where(_fold(5) != 0)
    labels = _table(spark, folder, "labels").where(_fold(5) != 0)
    model = toxicity.train(training, labels, language.train(training))
    return toxicity.score(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 or more words that an earlier document holds."""
    cleaned = remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document resembles those labelled as good than the corpus as a whole."""
    good = _table(spark, folder, "labels").where(F.col("quality") == 1)
    return cross_entropy_difference(_table(spark, folder, "documents"), good)


def labelled_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; a seventh of all rows has its label moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long").alias("label")
    known = _table(spark, folder, "embeddings").where(F.col("label").isNotNull())
    vectors = vector_search.quantized(known, 256, keep=("label",)).select("vec_id", label, "weights")
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by source weights 1, 2, 3 and again, none taken more than three times."""
    docs = mixing.measured(_table(spark, folder, "documents"), F.array("source"))
    sizes = mixing.source_sizes(docs)
    targets = mixing.capped_shares(sizes, {source: 1 + i % 3 for i, source in enumerate(sizes)})
    mixed = mixing.mix(docs, {source: round(target) for source, target in targets.items()})
    rows = [(source, sizes[source], float(target)) for source, target in targets.items()]
    named = spark.createDataFrame(rows, "source string, source_size long, target double")
    return mixed.join(named, F.get("sources", F.lit(0)).eqNullSafe(F.col("source"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken"
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most telling phrases of two or three words in every language."""
    return collocations(_table(spark, folder, "documents"))
