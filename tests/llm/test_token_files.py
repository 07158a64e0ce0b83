"""Tests that the encoder matches the tokenizer and that token files round-trip losslessly."""

import os
import zlib
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_records, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    plain_ids,
    read_sample_rows,
)
from voltsift.llm.jobs import export_tokens
from voltsift.llm.token_files import SequenceFile, read_token_files, write_token_files
from voltsift.llm.tokens import Encoder

FRAGMENTS = st.sampled_from(
    [
        *" \n\t\0\xa0\u2003.,'aÉà×",
        "  ",
        "\n\n",
        "'s",
        "the",
        "42",
        "<|endoftext|>",
        "x" * 11,
    ]
)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.lists(FRAGMENTS).map("".join), max_size=6))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_to_lists(encoder, texts) == list(map(plain_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_file = "word_bpe_49k.json"
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file))
    assert encode_to_lists(encoder, EDGE_CASE_TEXTS) == [
        plain_ids(text, tokenizer_file) for text in EDGE_CASE_TEXTS
    ]


@pytest.fixture(scope="module")
def written(spark, encoder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token files")
    documents_df = documents(spark, make_edge_case_rows(), clashing=True)
    manifest_df = write_token_files(
        documents_df,
        str(output_dir),
        encoder,
        16,
        sequences_per_batch=4,
        text_bytes_per_file=60_000,
    )
    return output_dir, collect_records(manifest_df.orderBy("number"))


def get_rows_in_file_order():
    return sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""),
    )


def test_edge_case_documents_round_trip_in_id_order(spark, written):
    actual = rows(read_token_files(spark, str(written[0])).orderBy("start"))
    expected = [(doc_id, plain_ids(text)) for doc_id, text in get_rows_in_file_order()]
    assert [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, _, ids in actual
    ] == expected
    assert [start for _, start, _ in actual] == [
        0,
        *accumulate(len(ids) for _, ids in expected),
    ][:-1]


def test_files_are_arrow_ipc_streams_of_fixed_size_lists(written):
    output_dir, manifest = written
    assert len(manifest) > 2
    table = pa.ipc.open_stream(output_dir / manifest[0]["file"]).read_all()
    assert table.schema.field("input_ids").type == pa.list_(pa.uint16(), 16)
    assert table.schema.field("attention_mask").type == pa.list_(pa.bool_(), 16)
    assert len(table) == manifest[0]["n_sequences"]


def test_random_access_is_zero_copy_and_masks_only_padding(written):
    output_dir, manifest = written
    allocated_before = pa.total_allocated_bytes()
    files = [SequenceFile(str(output_dir / entry["file"])) for entry in manifest]
    sequences = [file[index] for file in files for index in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert not any(ids.flags.owndata for ids, _ in sequences)
    unmasked_ids = np.concatenate(
        [ids[mask.to_numpy(zero_copy_only=False)] for ids, mask in sequences]
    )
    assert unmasked_ids.tolist() == list(
        chain.from_iterable(plain_ids(text) for _, text in get_rows_in_file_order())
    )
    assert sum(mask.false_count > 0 for _, mask in sequences) <= len(files)
    with pytest.raises(IndexError):
        files[0][len(files[0])]


def test_reads_only_files_from_latest_completed_run(spark, encoder, tmp_path):
    write_token_files(documents(spark, [(1, "first")]), str(tmp_path), encoder)
    write_token_files(
        documents(spark, [(2, "second")]), str(tmp_path), Encoder(end_id=70_000)
    )
    expected = np.array([*plain_ids("second")[:-1], 70_000], "<u4").tobytes()
    assert rows(read_token_files(spark, str(tmp_path))) == [(2, 0, expected)]


def test_empty_input_writes_no_token_files(spark, encoder, tmp_path):
    assert rows(write_token_files(documents(spark, []), str(tmp_path), encoder)) == []
    assert rows(read_token_files(spark, str(tmp_path))) == []


def test_export_tokens_lists_every_document(spark, tiny_data):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_sample_rows(tiny_data, "documents", "doc_id", "text")
    ):
        ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert sorted(rows(export_tokens(spark, tiny_data))) == expected
