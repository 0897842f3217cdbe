"""From raw documents to token ids: the stages that make a training corpus.

Each stage takes (spark, docs, source_dir), works on all rows that the one before it kept, and
is written out before the next begins. ``run`` applies them in order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import bpe, decontaminate, line_dedup, quality, simhash
from roadlens.llm.tables import read_table, unused
from roadlens.session import shared_path


#: Texts that a Python worker gets at a time. Spark's 10,000 would be tens of megabytes, several times over.
TEXTS_AT_ONCE = 1_000


def _use_small_batches(spark: SparkSession) -> None:
    """For this session; plans read the setting when they run."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    _use_small_batches(spark)
    score = unused(docs, "quality_score")
    scored = quality.with_quality(docs, read_table(spark, source_dir, "labels"), column=score)
    return scored.where(F.col(score) >= quality.KEEP_SCORE).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document, without the lines that an earlier one has; n_chars follows the text."""
    _use_small_batches(spark)
    lines = unused(docs, "lines")
    cleaned = line_dedup.without_repeated_lines(docs, column=lines).withColumn("text", F.col(f"{lines}.kept"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    _use_small_batches(spark)
    return simhash.keep_first_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    _use_small_batches(spark)
    return decontaminate.without_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def to_token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    _use_small_batches(spark)
    encoded = bpe.encode_and_verify(spark, F.col("text"), bpe.read_vocabulary())
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.token_ids", "encoded.decodes_back")


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE", to_token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to the run's own shared folder, and emptied once the
    next one is there."""
    docs, folder = read_table(spark, source_dir, "documents"), shared_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        before = docs.schema
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            spark.createDataFrame([], before).write.mode("overwrite").parquet(f"{folder}/{number - 1}")
    return docs
