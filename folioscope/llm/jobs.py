"""Jobs that run each corpus operator with its production parameters on a folder of Parquet tables.

| Table | Columns |
| --- | --- |
| `documents` | doc_id, text, source |
| `labels` | doc_id, toxic (0 or 1) |
| `benchmark` | item_id, text |
| `pages` | page_id, url, html |
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.decontamination import flag_contamination, split_question_answer
from folioscope.llm.documents import in_fold, encode_utf8
from folioscope.llm.html_text import extract_main_text
from folioscope.llm.jaccard_join import near_duplicate_classes
from folioscope.llm.language_model import train_and_score
from folioscope.llm.piece_lattice import load_piece_model
from folioscope.llm.piece_sampling import decode_pieces, sample_segmentations
from folioscope.llm.quality_rules import evaluate_document_quality
from folioscope.llm.sharding import assign_shards
from folioscope.llm.suffix_dedup import find_repeated_spans
from folioscope.llm.toxicity import score_toxicity, train_toxicity
from folioscope.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
SHARDS = 24
RECORD_HEADER_BYTES = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate component (Jaccard similarity >= 0.8)."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 6/7 of the documents and return every document's unigram and trigram log10 probability."""
    return train_and_score(
        read_table(spark, folder, "documents"), learn_from=~in_fold(7, 2)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether the document and its source pass the quality rules."""
    return evaluate_document_quality(
        read_table(spark, folder, "documents"), host="source"
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample two SentencePiece segmentations per document."""
    return encode_and_verify(read_table(spark, folder, "documents"))


def encode_and_verify(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Sample segmentations and add `n_pieces` and `round_trip` (whether decoded and original checksums match)."""
    model = load_piece_model(model_path)
    round_trip = F.crc32(encode_utf8(decode_pieces("piece_ids", model))) == F.col(
        "text_crc32"
    )
    sampled = sample_segmentations(documents, model)
    return sampled.withColumns(
        {"n_pieces": F.size("piece_ids"), "round_trip": round_trip}
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity classifier on the labels of 3/4 of the documents and score every document."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    model = train_toxicity(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark text and report the matching items."""
    items = split_question_answer(read_table(spark, folder, "benchmark"))
    return flag_contamination(read_table(spark, folder, "documents"), items)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to host reputation."""
    return classify_urls(read_table(spark, folder, "pages"), URL_RULES)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in 24 shards of equal row count, co-locating identical texts where they fit."""
    return assign_shards(read_table(spark, folder, "documents"), SHARDS).selectExpr(
        "doc_id",
        f"text_bytes + {RECORD_HEADER_BYTES} as size",
        "text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a hash of the remainder."""
    return find_repeated_spans(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) as n_removed",
        "bigint(size(spans)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, folder, "pages"))
