import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tallyhouse.llm.packing_plan import plan_packing, round_up_lengths
from tallyhouse.llm.queries import default_tokenizer_path
from tallyhouse.llm.token_ids import TokenEncoder
from tallyhouse.session import create_metadata_df
from tests.comparing import sort_rows, collect_sorted
from tests.llm.made_up import documents, generate_text, with_clashing_columns


def validate_and_count_sequences(
    counts: dict[int, int], capacity: int, **options
) -> int:
    """Assert that the packing plan places each piece exactly once and return the sequence count."""
    pieces_by_sequence = defaultdict(list)
    ranks_by_length = defaultdict(list)
    for (
        length,
        start_rank,
        end_rank,
        first_sequence,
        per_sequence,
        offset,
    ) in plan_packing(counts, capacity, **options):
        ranks_by_length[length] += range(start_rank, end_rank)
        for n in range(end_rank - start_rank):
            pieces_by_sequence[first_sequence + n // per_sequence].append(
                (offset + n % per_sequence * length, length)
            )
    assert ranks_by_length == {
        length: list(range(count)) for length, count in counts.items()
    }
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= capacity
        )
    assert sorted(pieces_by_sequence) == list(range(len(pieces_by_sequence)))
    return len(pieces_by_sequence)


def test_rounds_lengths_up_to_max_of_equal_sized_groups():
    assert round_up_lengths({5: 1, 6: 3, 9: 2}, groups=3) == {6: 4, 9: 2}


@pytest.mark.parametrize("pieces", [1, 30, 20_000])
def test_sequence_count_is_near_lower_bound(pieces):
    lengths = np.clip(
        np.random.default_rng(0).lognormal(6, 1, pieces).astype(int), 1, 2048
    )
    assert (
        validate_and_count_sequences(Counter(lengths.tolist()), 2048)
        <= lengths.sum() / 2048 * 1.002 + 1
    )


def test_configuration_packing_beats_best_fit_worst_case():
    counts = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert validate_and_count_sequences(counts, 1000, groups=50) == 900
    assert validate_and_count_sequences(counts, 1000, groups=0) == 1100


def test_plan_size_does_not_grow_with_piece_count():
    assert (
        len(plan_packing({n: 10**11 // (n + 300) for n in range(1, 2049)}, 2048))
        < 50_000
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    fragments = [*"aΣßİ漢😀7.,!'»<́ \x1c\x85\x00   \n\t", "'s", "word", "<|endoftext|>"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = TokenEncoder(tokenizer_json)
    for _ in range(2):
        encoded = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert encoded == [encoding.ids for encoding in expected]


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, generate_text(n % 25, n)) for n in range(200)] + [(7, "same")] * 150
    rows += [
        (None, None),
        (300, "a " * 63),
        (301, "a " * 64),
        (302, generate_text(20_000, 0)),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), default_tokenizer_path(), 64), 64
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64

    actual = []
    for piece in packed_df.collect():
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        actual.append((piece.doc_id, piece.piece, piece.start, ids))
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, n // 64, n, ids[n : n + 64]) for n in range(0, len(ids), 64)
        ]
    assert sort_rows(actual) == sort_rows(expected)


def test_handles_invalid_lengths_and_column_collisions(spark):
    rows = [(length, -1, -1) for length in (None, 0, 4, 11)]
    pieces_df = with_clashing_columns(
        create_metadata_df(spark, rows, "length int, rank int, offset int")
    )
    assert collect_sorted(
        pack_pieces(pieces_df, 10).select("length", "rank", "sequence_id", "offset")
    ) == [
        (None, -1, None, None),
        (0, -1, None, None),
        (4, -1, 0, 0),
        (11, -1, None, None),
    ]


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), default_tokenizer_path())
        ).collect()
        == []
    )
