import os
import random
import zlib
from collections import defaultdict
from dataclasses import astuple

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import rows
from tests.llm.texts import (
    make_documents,
    make_edge_case_documents,
    make_prose,
    with_conflicting_columns,
)
from wardlake.llm.corpus import read_documents
from wardlake.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_conversations,
    pack_documents,
    place_by_dot_product,
)
from wardlake.llm.queries import packed_documents, load_word_vocabulary
from wardlake.llm.tokens import Vocabulary, pack_token_ids
from wardlake.operators.frames import create_local_df

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_word_vocabulary(spark)


def reference_encoder(filename="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    return lambda text: pack_token_ids(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    )


def joined(chunks, key, order, column):
    result = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk[order]):
        assert chunk[order] * len(chunk[column]) == chunk.length * len(
            result[chunk[key]]
        )
        result[chunk[key]] += chunk[column]
    return result


def assert_within_limits(limits, chunks):
    usage = defaultdict(lambda: np.zeros(3, int))
    for chunk in chunks:
        usage[chunk.sequence_id] += (chunk.length, 1, chunk.loss_tokens)
    assert (np.array([*usage.values()]) <= astuple(limits)).all()


def test_packing_is_lossless_with_minimal_padding(spark, vocabulary, monkeypatch):
    monkeypatch.setattr("wardlake.llm.packing.POOL_EXAMPLES", 150)
    monkeypatch.setattr("wardlake.llm.tokens.WORD_CACHE_BYTES", 50_000)
    monkeypatch.setattr("wardlake.llm.tokens.PORTION_BYTES", 10_000)
    texts = [make_prose(i, random.Random(i).randrange(1, 400)) for i in range(300)]
    texts += [
        None,
        "",
        make_prose(1, 50_000),
        "It's ΟΔΟΣ é ́a\xa0b\x1cc<|endoftext|>😀 12",
    ]
    texts += [" ".join(f"a{c} {c}. B{c}b'" for c in map(chr, range(0x600)))]
    packed_df = pack_documents(make_documents(spark, texts), vocabulary)
    chunks = packed_df.collect()

    encode = reference_encoder()
    assert joined(chunks, "doc_id", "start", "ids") == {
        i: encode(t) for i, t in enumerate(texts)
    }
    assert_within_limits(SequenceLimits(), chunks)
    sequences = joined(chunks, "sequence_id", "offset", "ids")
    assert sum(chunk.length for chunk in chunks) > 0.98 * 2048 * len(sequences)
    padded = {
        sequence_id: ids.ljust(4 * 2048, b"\0")
        for sequence_id, ids in sequences.items()
    }
    assert dict(rows(assemble_sequences(packed_df), "sequence_id", "ids")) == padded


def test_checksums_match_reference_tokenizer_on_sample_corpus(spark, sample_dir):
    encode, expected = reference_encoder(), []
    for doc_id, text in rows(read_documents(spark, sample_dir), "doc_id", "text"):
        ids = np.frombuffer(encode(text), "<u4")
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    assert (
        rows(packed_documents(spark, sample_dir).drop("sequence_id", "offset"))
        == expected
    )


def test_conversation_packing_preserves_loss_mask_and_respects_limits(
    spark, as_if_large
):
    # These chat turns are synthetic test data.
    rng = random.Random(7)
    turns = [
        (
            conv_id,
            turn,
            ("user", "assistant")[turn % 2],
            make_prose(rng.random(), rng.randrange(1, 25)),
        )
        for conv_id in [None, *range(60)]
        for turn in range(200 if conv_id == 0 else rng.randrange(1, 4))
    ]
    turns += [
        (99, None, None, None),
        (99, 1, "assistant", "Yes."),
        (99, 1, "assistant", "Yes."),
    ]
    limits = SequenceLimits(tokens=256, segments=3, loss_tokens=64)
    vocabulary = Vocabulary.load(spark, "byte_bpe_50k.json", end_id=1)
    turns_df = with_conflicting_columns(create_local_df(spark, turns, TURNS_SCHEMA))
    chunks = pack_conversations(turns_df, vocabulary, limits).collect()

    encode = reference_encoder("byte_bpe_50k.json")
    ids = defaultdict(bytes)
    masks = defaultdict(bytes)
    for conv_id, _, role, text in turns:
        ids[conv_id] += encode(text)
        masks[conv_id] += bytes([role == "assistant"]) * (len(encode(text)) // 4)
    assert joined(chunks, "conv_id", "start", "ids") == ids
    assert joined(chunks, "conv_id", "start", "loss_mask") == masks
    assert all(chunk.loss_tokens == sum(chunk.loss_mask) for chunk in chunks)
    assert_within_limits(limits, chunks)
    split_conv_ids = {chunk.conv_id for chunk in chunks if chunk.start}
    assert split_conv_ids == {
        i for i, mask in masks.items() if len(mask) > 256 or sum(mask) > 64
    }
    assert rows(pack_conversations(turns_df.limit(0), vocabulary, limits)) == []


def test_dot_product_pairs_complementary_demands():
    """Packing by length alone would pair the two chunks with few loss tokens and need three bins."""
    lengths = np.array([50, 50, 49, 49])
    loss_tokens = np.array([5, 5, 45, 45])
    sequence_ids, _ = place_by_dot_product(
        lengths, loss_tokens, np.arange(4), SequenceLimits(100, 8, 50)
    )
    assert sequence_ids.tolist() == [0, 1, 0, 1]
    with pytest.raises(ValueError, match="exceeds"):
        place_by_dot_product(
            lengths, loss_tokens, np.arange(4), SequenceLimits(100, 8, 40)
        )


def test_packs_all_edge_case_rows(spark, vocabulary):
    packed_df = pack_documents(make_edge_case_documents(spark), vocabulary)
    assert [doc_id for (doc_id,) in rows(packed_df, "doc_id")] == [
        None,
        1,
        1,
        1,
        2,
        2,
        3,
    ]
    assert rows(pack_documents(make_documents(spark, []), vocabulary)) == []


def test_duplicate_documents_never_share_a_sequence(spark, vocabulary):
    docs_df = make_documents(spark, [make_prose(i, 30) for i in range(100)])
    packed = rows(
        pack_documents(docs_df.union(docs_df), vocabulary),
        "doc_id",
        "copy",
        "sequence_id",
    )
    assert [row[:2] for row in packed] == [
        (i, copy) for i in range(100) for copy in (0, 1)
    ]
    assert len({(doc_id, sequence_id) for doc_id, _, sequence_id in packed}) == 200


def test_placement_matches_naive_greedy_reference():
    rng = np.random.default_rng(2)
    limits = SequenceLimits(tokens=64, segments=4, loss_tokens=32)
    lengths = rng.integers(1, 40, 300)
    loss_tokens = np.minimum(rng.integers(0, 30, 300), lengths)
    demands = np.column_stack([lengths, np.ones(300), loss_tokens]) / astuple(limits)

    pending = sorted(range(300), key=lambda chunk: (lengths[chunk], loss_tokens[chunk]))
    expected, sequence_id, capacity = {}, 0, np.ones(3)
    while pending:
        if candidates := [
            chunk for chunk in pending if (demands[chunk] <= capacity).all()
        ]:
            best = max(candidates, key=lambda chunk: demands[chunk] @ capacity)
            expected[best] = sequence_id, (1 - capacity[0]) * limits.tokens
            capacity -= demands[best]
            pending.remove(best)
        else:
            sequence_id, capacity = sequence_id + 1, np.ones(3)
    placements = place_by_dot_product(lengths, loss_tokens, np.arange(300), limits)
    assert dict(enumerate(zip(*placements))) == expected
