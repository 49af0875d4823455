import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from innflow.llm import queries
from innflow.llm.packing import assemble_sequences, pack_documents
from innflow.llm.packing_plan import (
    enumerate_size_combinations,
    plan_packing,
    solve_repeat_counts,
)
from innflow.llm.token_ids import CachingEncoder
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_set_path, collect_rows

TOKENIZER_PATH = str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILENAME))


def encode_texts(texts):
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(TOKENIZER_PATH).encode_batch(
        texts, add_special_tokens=False
    )
    return [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]


def compute_padding_ratio(chunks_df, window):
    """Return the padding ratio, asserting that sequence IDs and offsets are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        chunks_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and 0 < length <= window - offset
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return 1 - sum(sequence_lengths.values()) / (window * len(sequence_lengths))


def test_sample_documents_are_packed_losslessly_with_low_padding(spark):
    chunks_df = queries.packed_sequences(spark, get_data_set_path("sf0.01"))
    rows = sample_rows()
    tokens_by_doc = dict(
        zip([row[0] for row in rows], encode_texts(row[1] for row in rows), strict=True)
    )
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in collect_rows(chunks_df):
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(tokens_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert compute_padding_ratio(chunks_df, 1024) < 0.005


@pytest.mark.parametrize("window", [7, 1024, 5000])
def test_edge_case_rows_round_trip(spark, window):
    rows = make_edge_case_rows()
    chunks_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), TOKENIZER_PATH, window
    )
    actual = Counter(
        (doc_id, *token)
        for doc_id, start, ids in collect_rows(chunks_df, "doc_id", "start", "ids")
        for token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
    )
    encoded_rows = zip(rows, encode_texts(row[1] for row in rows), strict=True)
    assert actual == Counter(
        (row[0], *token)
        for row, ids in encoded_rows
        for token in enumerate(ids.tolist())
    )
    assert compute_padding_ratio(chunks_df, window) < 0.05


def test_poorly_fitting_documents_are_split_unless_padding_is_allowed(spark):
    docs = documents(spark, [(n, " a" * 39) for n in range(320)]).repartition(5)
    assert compute_padding_ratio(pack_documents(docs, TOKENIZER_PATH, 64), 64) == 0
    unsplit_df = pack_documents(docs, TOKENIZER_PATH, 64, min_fill=0)
    assert (unsplit_df.count(), compute_padding_ratio(unsplit_df, 64)) == (320, 0.375)


def test_assembled_sequences_contain_chunks_followed_by_padding(spark):
    docs = documents(spark, [(n, prose(n, n)) for n in range(1, 30)])
    chunks_df = pack_documents(docs, TOKENIZER_PATH, 32)
    expected = defaultdict(bytes)
    for sequence_id, _, ids in collect_rows(chunks_df, "sequence_id", "offset", "ids"):
        expected[sequence_id] += ids
    assembled = collect_rows(
        assemble_sequences(chunks_df, 32, pad_id=9), "sequence_id", "ids"
    )
    assert assembled == [
        (sequence_id, (ids + b"\x09\0\0\0" * 32)[:128])
        for sequence_id, ids in expected.items()
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), TOKENIZER_PATH).count() == 0


def test_repeat_counts_satisfy_kkt_conditions():
    combinations = np.array(list(enumerate_size_combinations(48, 3, 48)))
    histogram = np.append(0, np.random.default_rng(1).integers(0, 1000, 48)).astype(
        float
    )
    matrix = np.array(
        [np.bincount(sizes, minlength=49)[1:] for sizes in combinations]
    ).T
    repeats = solve_repeat_counts(combinations, histogram)
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-3
        and abs(neg_gradient[repeats > 0]).max() < 1e-3
    )


def test_least_squares_outperforms_greedy_packing():
    histogram = {51: 600, 27: 600, 26: 600, 23: 600, 46: 300}
    slots = plan_packing(histogram, 100, depth=3, min_fill=0)
    assert max(slot.position // 100 + slot.sequences for slot in slots) == 900


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *" \n\t\r\x1c\x85\xa0 　'sé1.,😀",
        "  ",
        " the",
        "'ll",
        "<|endoftext|>",
    ]

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_encodings_match()
