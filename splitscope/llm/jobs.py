"""The corpus operators applied to the tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitscope.llm import byte_pairs
from splitscope.llm import exact_copies as copies
from splitscope.llm import near_copies as similar
from splitscope.llm import language_model, quality_rules, repeated_passages, sequence_packing, toxic_spans, vector_graph
from splitscope.llm import source_mix as mix
from splitscope.llm.staging import staged


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _decided(scores: DataFrame, held_out: Column, *more: str) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), *more)


def quality_ensemble(spark: SparkSession, data_dir: str) -> quality_rules.RuleEnsemble:
    """Quality rules learned from the labelled documents outside the held-out fifth."""
    labels = _table(spark, data_dir, "labels").where(_fold(5) != 0)
    return quality_rules.fit_on_documents(_table(spark, data_dir, "documents"), labels, "quality")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by rules over statistics of its text."""
    scores = quality_rules.quality_scores(_table(spark, data_dir, "documents"), quality_ensemble(spark, data_dir))
    return _decided(scores, _fold(5) == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the spans that make it so."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where(_fold(4) != 2)
    field = toxic_spans.fit_on_documents(docs, labels, "toxic")
    return _decided(toxic_spans.toxicity(docs, field), _fold(4) == 2, "spans")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal without white space, and which one stays."""
    return copies.exact_copies(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources, weighted 5, 2 and 1 in turn, takes from each document."""
    return mix.source_mix(_table(spark, data_dir, "documents")).drop("copies")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90% alike."""
    return similar.near_copies(_table(spark, data_dir, "documents"), size=3, percent=90)


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Byte-pair tokens of every document, decoded again; ``vocabulary`` is a file's path."""
    return byte_pairs.token_digests(_table(spark, data_dir, "documents"), byte_pairs.vocabulary_text(vocabulary))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return vector_graph.nearest_vectors(_table(spark, data_dir, "embeddings"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without the passages of 50 bytes that earlier ones have."""
    left = repeated_passages.repeated_passages(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a three-word model of six sevenths of them."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(7) == 2
    scores = language_model.language_model_scores(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where the tokens of every document lie in sequences of 2048; ``vocabulary`` is a file's path."""
    pieces = sequence_packing.token_pieces(_table(spark, data_dir, "documents"), byte_pairs.vocabulary_text(vocabulary))
    stored = staged(pieces, "token-pieces")
    return sequence_packing.packed(stored.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
