"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail the rules, its remaining documents are rejected too. Each host's failure rate is
shrunk towards the mean across hosts using an empirical Bayes beta prior, so that a small host is not rejected because
of a few bad documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    offsets_to_parent_indices,
    segment_sums,
)
from folioscope.llm.documents import doc_id, encode_utf8
from folioscope.llm.tasks import Columns, map_batches
from folioscope.llm.words import Words, split_on_space
from folioscope.operators.combine import broadcast_if_small
from folioscope.sources.workspace import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]

# Keep the prior at least as strong as a uniform prior, and finite when there is no variance between hosts.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1e4)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A value equal to a threshold passes.

    Only the first two rules reject a document directly. All document rules count towards its host's failure rate.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    mean_word_length: tuple[int, int] = (2, 12)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        return F.expr(
            f"n_words < {self.min_words} or 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        )

    def any_failed(self) -> Column:
        min_length, max_length = self.mean_word_length
        return self.base_failed() | F.expr(
            f"""100 * n_symbols > {self.max_symbols_per_100_words} * n_words
                or 100 * n_dup_lines > {self.max_duplicate_line_percent} * n_lines
                or word_chars not between {min_length} * n_words and {max_length} * n_words"""
        )


DEFAULT_RULES = QualityRules()


def evaluate_document_quality(
    documents: DataFrame, host: Column | str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the `compute_document_metrics` columns plus `base_failed`, `kept`, `rule_failed` and `host_failure_rate`.

    A document is kept unless it fails a base rule or its host is rejected. Documents with a null host skip the host
    check. Null text has no words and fails. Texts are never truncated, duplicate rows are counted separately, null ids
    are preserved, and empty input returns no rows.
    """
    failure_flags = {
        "base_failed": rules.base_failed(),
        "rule_failed": rules.any_failed(),
    }
    metrics = materialize(
        compute_document_metrics(documents, host).withColumns(failure_flags)
    )
    host_quality = evaluate_host_quality(metrics, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    return metrics.join(broadcast_if_small(host_quality), "host", "left").select(
        "doc_id",
        *_METRIC_COLUMNS[:-1],
        "base_failed",
        F.expr("not base_failed and host_rejected is not true as kept"),
        "n_lines",
        "rule_failed",
        "host",
        "host_failure_rate",
    )


def compute_document_metrics(documents: DataFrame, host: Column | str) -> DataFrame:
    """Return `doc_id`, `host` and the following counts for each document:

    - `n_words`: whitespace-separated words, and `word_chars`: code points in those words;
    - `n_symbols`: occurrences of characters in `SYMBOLS`;
    - `n_lines`: non-blank lines, and `n_dup_lines`: those that duplicate an earlier line;
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once in the document.
    """

    def compute_batch_metrics(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = batch["data"].to_pylist()
        words = split_on_space(texts).words()
        lines_per_doc = [
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        ]
        yield (
            batch["doc_id"],
            batch["host"],
            words.counts(),
            [
                len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES))
                for text in texts
            ],
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            [len(lines) - len(set(lines)) for lines in lines_per_doc],
            _count_repeated_words(words),
            [len(lines) for lines in lines_per_doc],
        )

    host = (F.col(host) if isinstance(host, str) else host).cast("string").alias("host")
    schema = "doc_id bigint, host string, " + ", ".join(
        f"{name} bigint" for name in _METRIC_COLUMNS
    )
    return map_batches(
        documents.select(doc_id(), host, encode_utf8("text").alias("data")),
        compute_batch_metrics,
        schema,
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    ngrams = words.windows(REPEAT_WINDOW_WORDS)
    keys = (
        ngrams.hashes
        + offsets_to_parent_indices(ngrams.offsets).astype(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(keys)
    equals_previous = ~changes(keys[order])
    starts = words.window_starts(REPEAT_WINDOW_WORDS)[
        order[equals_previous | np.roll(equals_previous, -1)]
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_repeated[starts + offset] = True
    return segment_sums(is_repeated, words.offsets)


def evaluate_host_quality(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate `rule_failed` by `host` into `n_documents`, `n_failed`, `host_failure_rate` and `host_rejected`."""
    count_exprs = F.expr("count(*) as n_documents"), F.expr(
        "count_if(rule_failed) as n_failed"
    )
    host_counts = materialize(
        documents.filter("host is not null").groupBy("host").agg(*count_exprs)
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_documents") + alpha + beta)
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior for the true host failure rates by the method of moments, and return (alpha, beta).

    Hosts are weighted equally so that one large host cannot dominate the prior. The expected sampling variance is
    subtracted from the observed variance.
    """
    moments = (
        "avg(n_failed / n_documents)",
        "var_samp(n_failed / n_documents)",
        "avg(1 / n_documents)",
    )
    mean, variance, mean_inverse_count = (
        value or 0.0 for value in host_counts.selectExpr(*moments).first()
    )
    min_strength, strength = _PRIOR_STRENGTH_BOUNDS
    if 0 < mean < 1 and mean_inverse_count < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
            1 - mean_inverse_count
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), strength)
    return mean * strength, (1 - mean) * strength
