"""Test that sequence packing preserves all tokens, leaves no gaps, and groups similar documents."""

import os
import random
from itertools import groupby, pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from formcast.llm.hilbert import hilbert_keys
from formcast.llm.packing import pack_documents, assemble_sequences
from formcast.llm.queries import tokenizer_path
from tests.llm.corpora import make_documents_df, prose, make_corpus_with_duplicates


def unpack_token_ids(buffer: bytes) -> list[int]:
    return np.frombuffer(buffer, "<u4").tolist()


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_preserves_tokens_and_fills_sequences(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    edge_case_text = (
        "It's İstanbul ΟΔΟΣ é ́ a<|endoftext|>b <|startoftext|> x\x1cy z 12'LL"
    )
    texts = dict([*make_corpus_with_duplicates(), (1000, edge_case_text)])
    packed_df = pack_documents(
        make_documents_df(spark, [*texts.items(), (None, "no id")]), path, 2, 1000
    ).cache()
    chunks = packed_df.orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(path)

    for doc_id, doc_chunks in groupby(chunks, lambda chunk: chunk.doc_id):
        expected, token_ids = [
            *tokenizer.encode(texts.pop(doc_id) or "", add_special_tokens=False).ids,
            2,
        ], []
        for chunk in doc_chunks:
            assert (chunk.start, chunk.doc_tokens, 4 * chunk.length) == (
                len(token_ids),
                len(expected),
                len(chunk.ids),
            )
            token_ids += unpack_token_ids(chunk.ids)
        assert token_ids == expected
    assert not texts
    assert all(
        (prev.curve_key, prev.doc_id) <= (curr.curve_key, curr.doc_id)
        for prev, curr in pairwise(chunks)
    )

    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        len(token_ids) == 1000 or len(token_ids).bit_count() == 1
        for token_ids in sequences.values()
    )
    for chunk in chunks:
        assert sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ] == unpack_token_ids(chunk.ids)


def test_packs_documents_with_same_vocabulary_together(spark):
    rng = random.Random(0)
    vocabularies = ["ka ki ku".split(), "mor dan tel".split(), "ush esh osh".split()]
    rows = [
        (doc_id, prose(rng, 400, vocabularies[doc_id % 3])) for doc_id in range(150)
    ]
    chunks = (
        pack_documents(make_documents_df(spark, rows), tokenizer_path(), 2)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert (
        sum(prev.doc_id % 3 != curr.doc_id % 3 for prev, curr in pairwise(chunks)) < 20
    )


def test_handles_empty_input_and_duplicate_rows(spark):
    assert (
        pack_documents(make_documents_df(spark, []), tokenizer_path(), 2).count() == 0
    )
    packed_df = pack_documents(
        make_documents_df(spark, [(7, None)] * 3), tokenizer_path(), 2
    )
    assert sorted(packed_df.select("sequence_id", "offset", "length").collect()) == [
        (0, 0, 1),
        (0, 1, 1),
        (1, 0, 1),
    ]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
