"""Tokenize whole texts into binary values of little-endian unsigned 32-bit token ids."""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardlake.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    slice_by_bytes,
)
from wardlake.llm.corpus import text_or_empty

ID_BYTES = 4

PORTION_BYTES = 5 << 20

# A worker clears its word cache once it exceeds this size.
WORD_CACHE_BYTES = 48 << 20

# Latin, Greek and Cyrillic letters that remain single letters when normalised or lowercased.
PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁ]"
PLAIN_LETTERS = "".join(re.findall(PLAIN_LETTER, "".join(map(chr, range(0x500)))))


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast ``tokenizers`` definition and its end-of-text token id.

    Set ``by_word`` only for a tokenizer that is case-insensitive, drops whitespace, splits between
    letters and punctuation, and uses an end-of-word suffix. A word's ids are then independent of
    context, so a worker encodes each distinct word only once, which is several times faster.
    """

    shared: Broadcast
    end_id: int
    by_word: bool

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        filename: str,
        end_id: int,
        *,
        by_word: bool = False,
        folder: str | None = None,
    ) -> Vocabulary:
        """Read and broadcast ``filename`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text(
            "utf-8"
        )
        return cls(
            spark.sparkContext.broadcast({"definition": definition}), end_id, by_word
        )

    def encode(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the ``ids`` of each whole ``text``, ending in ``end_id``.

        Null text is treated as empty.
        """

        def tokenize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Workers reuse their copy of a broadcast across tasks, so cache the encoder in it.
            worker_cache = self.shared.value
            if "encoder" not in worker_cache:
                worker_cache["encoder"] = (
                    _CachingWordEncoder if self.by_word else _Encoder
                )(worker_cache["definition"])
            for batch in batches:
                for chunk in slice_by_bytes(batch["text"], PORTION_BYTES):
                    ids = worker_cache["encoder"].encode(batch["text"][chunk])
                    yield batch[chunk].drop_columns("text").append_column("ids", ids)
                    pa.default_memory_pool().release_unused()

        texts = df.select(*keep, F.make_valid_utf8(text_or_empty()).alias("text"))
        encoded = texts.mapInArrow(
            tokenize_batches, texts.schema[:-1].add("ids", "binary")
        )
        return encoded.withColumn(
            "ids", F.concat("ids", F.lit(pack_token_ids([self.end_id])))
        )


class _Encoder:
    def __init__(self, definition: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [pack_token_ids(self._ids(text)) for text in texts.to_pylist()], pa.binary()
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class _CachingWordEncoder(_Encoder):
    """Caches ids per word, ignoring case and punctuation, and tokenizes only cache misses."""

    WORDS_PER_CALL = 500

    def __init__(self, definition: str):
        super().__init__(definition)
        suffix = self._tokenizer.model.end_of_word_suffix
        self._word_ends = [
            i for t, i in self._tokenizer.get_vocab().items() if t.endswith(suffix)
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        text_bounds = lengths_to_bounds(words.value_lengths().to_numpy())
        words = words.flatten().dictionary_encode()

        unique_words = words.dictionary
        is_plain = pc.match_substring_regex(
            unique_words, f"^{PLAIN_LETTER}+[[:punct:]]*$"
        )
        normalised = pc.ascii_lower(pc.ascii_rtrim(unique_words, string.punctuation))
        stems = pc.if_else(is_plain, normalised, unique_words)
        trailing_punct = pc.if_else(
            is_plain, pc.utf8_ltrim(unique_words, PLAIN_LETTERS), ""
        )
        part_ids = self._look_up(pa.concat_arrays([stems, trailing_punct]))
        ids = pc.binary_join_element_wise(
            part_ids[: len(unique_words)], part_ids[len(unique_words) :], b""
        )
        data, word_bounds = flatten_bytes(ids.take(words.indices))
        return to_binary_array(data, word_bounds[text_bounds])

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._known_ids.nbytes > WORD_CACHE_BYTES:
            self._forget()
        words = words.dictionary_encode()
        # Build the hash table on the input words, the smaller side, and probe it with the cache.
        matches = pc.index_in(self._words, words.dictionary)
        cache_idx = np.full(len(words.dictionary), -1)
        cache_idx[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_words = words.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(new_words)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._known_ids.take(cache_idx[words.indices.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching plain-letter ones since each has exactly one end-of-word token."""
        is_plain = pc.match_substring_regex(words, f"^{PLAIN_LETTER}+$")
        plain_words = words.filter(is_plain)
        ids = [np.empty(0, "<u4")]
        for start in range(0, len(plain_words), self.WORDS_PER_CALL):
            batch_text = " ".join(
                plain_words.slice(start, self.WORDS_PER_CALL).to_numpy(False)
            )
            ids.append(np.array(self._ids(batch_text), "<u4"))
        ids = np.concatenate(ids)
        bounds = np.append(0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1)
        other_ids = super().encode(words.filter(pc.invert(is_plain)))
        restore_order = pc.rank(is_plain, sort_keys="descending").to_numpy() - 1
        return pa.concat_arrays([to_binary_array(ids, bounds), other_ids]).take(
            restore_order
        )

    def _forget(self) -> None:
        self._words, self._known_ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )
