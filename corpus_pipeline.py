"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the output of the previous stage, and the directory of the auxiliary tables
(`labels`, `benchmark`). All stages but the last preserve their input columns. Null and empty texts pass through all
filters and produce a single empty segmentation. Duplicate rows are deduplicated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.decontamination import drop_contaminated, split_question_answer
from folioscope.llm.jaccard_join import drop_near_duplicates
from folioscope.llm.jobs import encode_and_verify, read_table
from folioscope.llm.suffix_dedup import remove_repeated_spans
from folioscope.llm.toxicity import drop_toxic, train_toxicity
from folioscope.sources.workspace import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(
        docs,
        train_toxicity(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated span of 200 bytes or more, and drop documents that become empty as a result."""
    deduped_df = remove_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item."""
    return drop_contaminated(
        docs, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample SentencePiece segmentations of each document, and verify that they decode to the original text."""
    return encode_and_verify(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared workspace."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
