import zlib
from collections import Counter, defaultdict

from runledger.llm.packing import (
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from runledger.llm.queries import packed_sequences
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ids_to_bytes,
    documents,
    make_edge_case_documents,
    load_sample_texts,
    token_ids,
)
from tests.support import collect_records, collect_sorted_tuples


def check_sequence_lengths(pieces, capacity):
    """Assert that sequences are contiguous and within capacity, and return their token counts."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def expected_chunks(rows, capacity):
    return Counter(
        (doc_id, start, len(ids), ids_to_bytes(ids[start : start + capacity]))
        for doc_id, ids in ((row[0], token_ids(row[1])) for row in rows)
        for start in range(0, len(ids), capacity)
    )


def test_best_fit_emits_fullest_window_when_no_window_fits():
    pieces = [
        Piece(n, 0, length, length, b"")
        for n, length in enumerate([5, 7, 2, 6, 10, 4, 1])
    ]
    windows = pack_best_fit(pieces, capacity=10, open_windows=2)
    assert [([piece.length for piece in w.pieces], w.is_leftover) for w in windows] == [
        ([7, 2], False),
        ([10], False),
        ([6, 4], False),
        ([5, 1], True),
    ]


def test_query_packs_each_token_once_with_low_padding(spark, sample_dir):
    pieces = collect_records(packed_sequences(spark, sample_dir))
    expected = expected_chunks(load_sample_texts(sample_dir).items(), 2048)
    assert Counter(
        (p["doc_id"], p["start"], p["doc_tokens"], p["ids_crc32"]) for p in pieces
    ) == {
        (*chunk_key, zlib.crc32(ids)): count
        for (*chunk_key, ids), count in expected.items()
    }
    lengths = check_sequence_lengths(pieces, 2048)
    assert sum(lengths) > 0.99 * 2048 * len(lengths)


def test_partial_sequences_are_merged_across_tasks_and_padded(spark):
    pieces = pack_documents(
        documents(spark, [(n, "a") for n in range(7)], partitions=7), 16
    )
    ((_, doc_ids, lengths, ids),) = collect_sorted_tuples(
        assemble_sequences(pieces, 16, pad_id=9)
    )
    assert (doc_ids, lengths) == (list(range(7)), [2] * 7)
    assert ids == ids_to_bytes(token_ids("a") * 7 + (9, 9))


def test_handles_edge_case_rows_and_empty_input(spark):
    pieces = collect_records(
        pack_documents(
            make_edge_case_documents(spark, "ids", "start"), 500, open_windows=2
        )
    )
    actual = Counter(
        (p["doc_id"], p["start"], p["doc_tokens"], p["ids"]) for p in pieces
    )
    assert actual == expected_chunks(EDGE_CASE_ROWS, 500) and check_sequence_lengths(
        pieces, 500
    )
    assert pack_documents(documents(spark, [])).isEmpty()
