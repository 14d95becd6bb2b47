import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from folioscope.llm.repeats import find_duplicate_records
from folioscope.llm.words import split_on_punctuation, split_on_space
from tests.llm.support import sorted_tuples, split_into_words


def decode_spans(spans):
    words = [
        spans.data[start : start + length].tobytes().decode()
        for start, length in zip(*spans[1:3], strict=True)
    ]
    return [
        words[start:end]
        for start, end in zip(spans.offsets[:-1], spans.offsets[1:], strict=True)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["a", "\0", "é", "a" * 7, "a" * 60, " ", "\v", "\x1c", "\xa0"]
            )
        ).map("".join)
    )
)
def test_hashes_match_iff_words_are_equal(texts):
    spans = split_on_space([text.encode() for text in texts])
    assert decode_spans(spans) == [split_into_words(text) for text in texts]
    words = [word for text in texts for word in split_into_words(text)]
    hashes = spans.words().hashes.tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_ignores_punctuation_and_case_across_unicode_scripts():
    text = "¿QUÉ?—“Ça va”, x_2… Привет!基金，abc漢def"
    assert decode_spans(split_on_punctuation([b"", text.encode()])) == [
        [],
        re.findall(r"[基金漢]|[^\W_基金漢]+", text.lower()),
    ]


def test_returns_each_duplicate_record_once_with_skewed_keys(spark):
    def compute_keys(ids):
        return np.where(
            ids % 3 == 0, -1, np.where(ids % 100 == 1, ids // 2000, ids + 100)
        )

    def generate_records(batch):
        for ids in np.array_split(batch["id"].to_numpy(), 200):
            yield np.stack([compute_keys(ids), ids])

    actual = find_duplicate_records(
        spark.range(0, 9000, 1, 3),
        generate_records,
        ["key", "number"],
        100,
        bucket_size=20,
    ).collect()
    keys = compute_keys(np.arange(9000))
    duplicate_ids = np.flatnonzero(np.bincount(keys + 1)[keys + 1] > 1)
    assert sorted_tuples(actual) == sorted_tuples(
        zip(keys[duplicate_ids].tolist(), duplicate_ids.tolist(), strict=True)
    )


def test_ignores_keys_duplicated_only_within_one_owner(spark):
    def generate_records(batch):
        for row_id in batch["id"].to_pylist():
            yield np.array([[1, 2], [7, 8 if row_id == 299 else 7]])

    duplicates_df = find_duplicate_records(
        spark.range(0, 300, 1, 3),
        generate_records,
        ["key", "owner"],
        2,
        "owner",
        bucket_size=20,
    )
    assert set(duplicates_df.collect()) == {(2, 7), (2, 8)}
