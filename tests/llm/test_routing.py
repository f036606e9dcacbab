from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.compare import rows
from tests.llm.texts import make_documents, replace_random_words, make_prose
from wardlake.llm import routing, shingles
from wardlake.llm.routing import FAN_OUT, bucket_spans_per_hop, relay_buckets


@pytest.mark.parametrize(
    "buckets", [1, FAN_OUT, FAN_OUT + 1, 35_000_000, FAN_OUT**2, 10**10]
)
def test_bucket_ranges_per_hop_do_not_exceed_fan_out(buckets):
    spans = bucket_spans_per_hop(buckets)
    assert spans[-1] == 1 and buckets <= FAN_OUT * spans[0]
    assert all(
        span % next_span == 0 and span <= FAN_OUT * next_span
        for span, next_span in pairwise(spans)
    )
    assert len(spans) == 1 or buckets > FAN_OUT ** (len(spans) - 1)


def test_senders_are_evenly_distributed_across_relay_buckets():
    bucket_counts = Counter(
        bucket
        for sender in range(70)
        for bucket in relay_buckets(np.arange(3), 7, sender)
    )
    assert bucket_counts == dict.fromkeys(range(21), 10)


@pytest.mark.parametrize("terabytes", [1, 100])
def test_postings_batch_packs_into_few_rows_at_any_corpus_size(terabytes):
    buckets = (terabytes << 40) // shingles.BUCKET_TEXT_BYTES
    values = np.random.default_rng(0).integers(0, 1 << 63, 1_000_000)
    doc_ids = np.arange(len(values)) // 300
    span = bucket_spans_per_hop(buckets)[0]
    packed = shingles._pack_postings(
        values % buckets, doc_ids, values, span=span, sender=5, are_sizes=False
    )
    assert len(packed) < 5_000 and packed.nbytes < 11 * len(values)


@pytest.mark.parametrize("fan_out", [3, 5])
def test_shared_shingles_are_independent_of_hop_count(spark, monkeypatch, fan_out):
    monkeypatch.setattr(shingles, "SAMPLE_ONE_IN", 4)
    monkeypatch.setattr(shingles, "COMMON_IN_SAMPLE", 8)
    monkeypatch.setattr(shingles, "BUCKET_TEXT_BYTES", 4_000)
    texts = [
        replace_random_words(make_prose(seed % 2, 100), seed, seed % 5)
        for seed in range(100)
    ] + [None, "", "a"]
    docs_df = make_documents(
        spark, {(n - 50) ** 7: text for n, text in enumerate(texts)}
    )
    single_hop_rows = rows(shingles.group_shared_shingles(docs_df, 5))
    monkeypatch.setattr(routing, "FAN_OUT", fan_out)
    assert rows(shingles.group_shared_shingles(docs_df, 5)) == single_hop_rows
