"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.decontaminate import contaminated_passages
from mercato.llm.jaccard_join import similar_documents
from mercato.llm.licenses import license_summary
from mercato.llm.line_dedup import drop_frequent_lines
from mercato.llm.nearest import top_k
from mercato.llm.packing import packed_sequences
from mercato.llm.quality import score_quality
from mercato.llm.sharding import shuffled_shards
from mercato.llm.stages import staged
from mercato.llm.substring_dedup import remove_repeats
from mercato.llm.url_filter import filter_urls
from mercato.llm.vector_codes import codebook_digest, compress
from mercato.llm.vectors import whole_vectors
from mercato.session import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    return top_k(whole_vectors(table(spark, root, "embeddings")), F.col("vec_id") % 100 == 0)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = packed_sequences(table(spark, root, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of what it keeps."""
    kept = remove_repeats(table(spark, root, "documents"))
    digest = F.sha2(F.col("kept_text").cast("binary"), 256)
    return kept.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to allow by their URLs, and the rule that decided, if any."""
    return filter_urls(table(spark, root, "pages"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return score_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the component of near copies they belong to."""
    return similar_documents(table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A shard and a slot for every document; shard sizes differ by one row at most."""
    shards = shuffled_shards(table(spark, root, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, also edited, and where."""
    return contaminated_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document."""
    return license_summary(table(spark, root, "documents"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as one hex byte per part, with its error and that of its label."""
    codes, codebooks = compress(whole_vectors(table(spark, root, "embeddings"), 4096, keep=("label",)))
    codes = staged(codes, "codes")
    byte = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", F.array_join(byte, "").alias("code"), "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )


def frequent_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses for being common, and a digest of what it keeps."""
    kept = drop_frequent_lines(table(spark, root, "documents"))
    digest = F.sha2(F.col("kept_text").cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
