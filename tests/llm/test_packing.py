"""Test that sequence packing preserves all tokens, follows best-fit bin packing and leaves little unused capacity."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_executed_plan
from tipscope.llm.packing import OpenBins, assemble_sequences, pack_documents
from tipscope.llm.recipe import END_ID
from tipscope.llm.tokenizing import ID_TYPE


def reference_best_fit(lengths, capacity, max_open):
    """Yield best-fit placements by scanning a list of (bin id, remaining capacity), most recently used first."""
    open_bins, next_bin_id = [], 0
    for length in lengths:
        best_bin = min(
            (entry for entry in open_bins if entry[1] >= length),
            key=lambda entry: entry[1],
            default=None,
        )
        if best_bin:
            open_bins.remove(best_bin)
        else:
            best_bin = (next_bin_id, capacity)
            next_bin_id = next_bin_id + 1
        bin_id, remaining = best_bin
        if remaining > length:
            if len(open_bins) == max_open:
                open_bins.remove(min(open_bins, key=lambda entry: entry[1]))
            open_bins.insert(0, (bin_id, remaining - length))
        yield bin_id, capacity - remaining


def test_closes_fullest_bin_first():
    bins = OpenBins(capacity=10, max_open=2)
    # The third item needs a third bin, so bin 1 closes with two free slots and the length-2 item uses the next best fit.
    assert [bins.place(length) for length in (6, 8, 7, 2, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (0, 6),
    ]


@pytest.mark.parametrize("max_open", [1, 3, 50])
def test_bitset_lookup_matches_linear_search(max_open):
    lengths = random.Random(max_open).choices(range(1, 101), k=3000)
    bins = OpenBins(100, max_open)
    assert list(map(bins.place, lengths)) == list(
        reference_best_fit(lengths, 100, max_open)
    )


def test_chunks_reconstruct_documents_and_fill_sequences(
    spark, tokenizer_file, plain_ids
):
    boundary_texts = [" a" * 63, " a" * 64, " a" * 127]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        generate_text(0, 20_000),
        *(generate_text(seed, seed % 45) for seed in range(1500)),
    ]
    doc_ids = [*range(len(texts)), 20, 20, None, None]
    texts += [texts[20], "another text", "no id", "no id"]
    docs = with_clashing_columns(documents(spark, texts, doc_ids))
    packed_df = pack_documents(
        docs, tokenizer_file, END_ID, capacity=64, lane_documents=600
    ).cache()

    tokens_by_doc = defaultdict(list)
    chunks_by_sequence = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        tokens = tokens_by_doc[row.doc_id, row.copy]
        assert row.start == len(tokens) and 0 < row.length == len(row.ids) // 4
        assert row.piece == 0 or row.length == 64
        tokens += np.frombuffer(row.ids, ID_TYPE).tolist()
        chunks_by_sequence[row.sequence_id].append(row)
    reconstructed = [(doc_id, tokens) for (doc_id, _), tokens in tokens_by_doc.items()]
    assert sorted(reconstructed, key=str) == sorted(
        zip(doc_ids, map(plain_ids, texts)), key=str
    )

    for sequence in assemble_sequences(packed_df).collect():
        chunks = sorted(
            chunks_by_sequence[sequence.sequence_id], key=lambda row: row.offset
        )
        assert [*sequence.offsets, sequence.length] == [
            0,
            *np.cumsum([row.length for row in chunks]),
        ]
        assert sequence.length <= 64 and sequence.ids == b"".join(
            row.ids for row in chunks
        )
    assert len(chunks_by_sequence) < 1.03 * sum(map(len, tokens_by_doc.values())) / 64

    repacked_df = pack_documents(
        docs.repartition(7), tokenizer_file, END_ID, capacity=64, lane_documents=600
    )
    assert repacked_df.exceptAll(packed_df).isEmpty()
    packed_df.unpersist()


def test_packing_uses_single_shuffle(spark, tokenizer_file):
    packed_df = pack_documents(
        documents(spark, ["a", "b", "c"]), tokenizer_file, END_ID, 8, lane_documents=1
    )
    assert get_executed_plan(packed_df).count("Exchange") == 1


def test_handles_empty_input(spark, tokenizer_file):
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), tokenizer_file, END_ID, 8)
        ).count()
        == 0
    )
