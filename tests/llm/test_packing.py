from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cashloom.llm.packing import assemble_sequences, find_min_cost_cuts, pack_documents
from cashloom.llm.queries import packed_pieces
from cashloom.llm.tokenizing import CachedTokenizer, default_vocabulary
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x85",
    "a",
    "é",
    "'s",
    "1",
    ".",
    "😀",
]
TEXT_FRAGMENTS += ["×", ",", "'", "|", "ж", "s"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def cached():
    return CachedTokenizer(default_vocabulary())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_cached_tokenizer_matches_uncached(plain, cached, texts):
    token_ids, offsets = cached.encode(pa.array(texts).cast(pa.binary()))
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        *map(plain, texts)
    ]


def test_full_cache_does_not_change_token_ids(plain, cached, monkeypatch):
    monkeypatch.setattr("cashloom.llm.tokenizing._CACHE_BYTES", 5_000)
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert cached.encode(pa.array([text.encode()]))[0].tolist() == plain(text)


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_cuts_minimize_cost(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(cuts):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else 999
            for a, b in pairwise(cuts)
        )

    inner_positions = positions[1:-1]
    candidates = (
        cuts
        for count in range(len(steps))
        for cuts in combinations(inner_positions, count)
    )
    min_cost = min(compute_cost([0, *cuts, positions[-1]]) for cuts in candidates)
    assert (
        compute_cost(find_min_cost_cuts(positions, [*penalties.values()], 10))
        == min_cost
    )


def test_sequences_contain_every_token_once_in_order(spark, plain):
    docs = with_edge_case_rows(
        [
            *(generate_text(n, 7 * n) for n in range(60)),
            generate_text(1, 60_000),
            "z" * 9000,
        ]
    )
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, docs), "run", "order", "ids", "length"
    )
    packed_df = pack_documents(docs_df, length=128, run_bytes=20_000)
    chunks = packed_df.orderBy("sequence_id", "offset").collect()

    reconstructed = []
    for chunk in chunks:
        if chunk.start == 0:
            reconstructed.append((chunk.doc_id, chunk.doc_tokens, []))
        assert chunk.start == len(reconstructed[-1][2]) and chunk.length * 4 == len(
            chunk.ids
        )
        reconstructed[-1][2].extend(np.frombuffer(chunk.ids, "<u4").tolist())
    expected = [
        (doc_id, len(plain(text)) + 1, [*plain(text), 0]) for doc_id, text in docs
    ]
    assert sort_rows(reconstructed) == sort_rows(expected)
    doc_ids = [-1 if doc_id is None else doc_id for doc_id, *_ in reconstructed]
    assert doc_ids == sorted(doc_ids)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df, 128).collect()
    }
    for sequence_id, sequence_chunks in groupby(
        chunks, lambda chunk: chunk.sequence_id
    ):
        sequence_chunks = list(sequence_chunks)
        *offsets, num_tokens = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and num_tokens <= 128
        assert sequences[sequence_id] == b"".join(
            chunk.ids for chunk in sequence_chunks
        ).ljust(512, b"\0")

    repacked_df = pack_documents(docs_df.repartition(5), length=128, run_bytes=20_000)
    assert collect_sorted_rows(repacked_df) == sort_rows(map(tuple, chunks))


def test_splits_at_sentence_boundaries(spark, plain):
    sentence = " One two three four five six seven."
    chunks = pack_documents(
        create_corpus_df(spark, [(1, sentence * 40)]), length=30
    ).collect()
    assert len(chunks) > 1 and all(
        chunk.start % len(plain(sentence)) == 0 for chunk in chunks
    )


def test_handles_empty_input(spark):
    assert not pack_documents(create_corpus_df(spark, [])).collect()


def test_packed_corpus_has_low_padding_overhead(spark, data_dir):
    chunks = collect_sorted_rows(
        packed_pieces(spark, str(data_dir / "sf0.01")), "sequence_id", "length"
    )
    assert sum(length for _, length in chunks) > 0.97 * 1024 * len(dict(chunks))
