"""From raw documents to packed training sequences, one stored table after another.

Low-quality documents go first, then all but one of each group of near copies, then
passages that earlier documents hold, then documents with benchmark items; what is left
is packed into sequences. Rows with a null doc_id go through all stages like others, and of
fully repeated rows one stays, unless their texts hold no word. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.decontaminate import without_contaminated
from mercato.llm.jaccard_join import similar_documents
from mercato.llm.jobs import default_tokenizer, table
from mercato.llm.packing import packed_sequences
from mercato.llm.quality import accepted_documents
from mercato.llm.stages import numbered, staged, unnumbered
from mercato.llm.substring_dedup import without_repeats


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return accepted_documents(docs, table(spark, sf_dir, "labels"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, 0.8 alike."""
    rows = numbered(docs)
    firsts = similar_documents(rows, width=5, percent=80).where("doc_id = component_id")
    return unnumbered(rows.join(firsts.select("doc_id"), "doc_id", "left_semi"), docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    kept = unnumbered(without_repeats(numbered(docs)), docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also an edited one."""
    return without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into sequences of 1024 tokens."""
    return packed_sequences(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram jaccard join", keep_first_copies),
    ("substring dedup", cut_repeats),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, storing each stage's table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
