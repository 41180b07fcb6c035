"""Encode full texts as token IDs using a tokenizer file from the `tokenizers` library."""

import os
import struct
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from meterline.llm.batches import iter_chunks, map_texts
from meterline.llm.words import Words, split_words

BYTES_PER_ID = 4

# Each distinct word is encoded once per BLOCK_CHUNKS chunks. VOCABULARY_BYTES limits how much of the vocabulary
# is held as Python strings at a time.
BLOCK_CHUNKS = 48
VOCABULARY_BYTES = 256 * 1024

_TRAILING_PUNCTUATION_PATTERN = r"([a-z])([,.])$"
_PROBE_TEXT = " It's one,  two.\n\n3 4\t!\r?\vFive\fsix's. camelCase Größe İ ΟΔΟΣ "
# The Latin, Greek and Cyrillic letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))


def token_ids(
    spark: SparkSession, text: Column, tokenizer_file: str, end_id: int
) -> Column:
    """Return the token IDs of `text` followed by `end_id`, packed into BINARY as little-endian uint32 values.

    No other special token is added. The file is read on the driver and broadcast to the executors. If a probe shows
    that the tokenizer drops whitespace and splits off punctuation, words are deduplicated before encoding, which is
    several times faster. Otherwise each text is encoded in full.
    """
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    encode = (
        _Encoder.word_by_word
        if _Encoder(tokenizer_json.value).is_word_based()
        else _Encoder.text_by_text
    )
    suffix = _pack_ids([end_id])

    def tokenize(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return (
            pc.binary_join_element_wise(ids, suffix, b"")
            for ids in encode(_Encoder(tokenizer_json.value), texts)
        )

    return map_texts(text, tokenize, "binary")


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Return the number of tokens that `token_ids` produces for `text`, including the end token."""
    return (
        octet_length(token_ids(spark, text, tokenizer_file, end_id=0)) / BYTES_PER_ID
    ).cast("bigint")


class _Encoder:
    """Encodes chunks of texts as packed token IDs, either per text or per distinct word."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._letter_forms = {
            ord(letter): form
            for letter in _LETTERS
            if (form := self._inside_a_word(letter))
        }
        self._plain_letters = frozenset(map(chr, self._letter_forms))

    def is_word_based(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = [pa.array([" ".join([_PROBE_TEXT, _LETTERS, *added_tokens])])]
        return list(self.word_by_word(probe)) == list(self.text_by_text(probe))

    def text_by_text(self, texts: Iterable[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(map(self._encode_text, chunk.to_pylist()), pa.binary())
            for chunk in texts
        )

    def word_by_word(self, texts: Iterable[pa.Array]) -> Iterator[pa.Array]:
        chunks = map(split_words, texts)
        while block := list(islice(chunks, BLOCK_CHUNKS)):
            yield from self._spell_block(block)
            block.clear()

    def _spell_block(self, chunks: list[Words]) -> Iterator[pa.Array]:
        """Split off trailing punctuation, encode each distinct word once, and assemble each chunk's IDs by lookup."""
        raw_words = pa.concat_arrays(
            [chunk.vocabulary for chunk in chunks]
        ).dictionary_encode()
        pieces = split_words(
            pc.replace_substring_regex(
                raw_words.dictionary, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
            )
        )
        pa.default_memory_pool().release_unused()
        encoded = [
            pa.array(
                map(self._encode_word, words.to_numpy(zero_copy_only=False)),
                pa.binary(),
            )
            for words in iter_chunks(pieces.vocabulary, VOCABULARY_BYTES)
        ]
        ids = _concat_word_token_ids(pieces, pa.concat_arrays(encoded))
        offset = 0
        for chunk in chunks:
            yield _concat_word_token_ids(
                chunk, ids.take(raw_words.indices.slice(offset, len(chunk.vocabulary)))
            )
            offset += len(chunk.vocabulary)

    def _encode_text(self, text: str) -> bytes:
        return _pack_ids(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def _encode_word(self, word: str) -> bytes:
        """Encode one word, calling the tokenizer's model directly if its letters need no pre-tokenization."""
        if not self._plain_letters.issuperset(word):
            return self._encode_text(word)
        return _pack_ids(
            [
                token.id
                for token in self._model.tokenize(word.translate(self._letter_forms))
            ]
        )

    def _inside_a_word(self, letter: str) -> str | None:
        """Return the normalized, pre-tokenized form of a mid-word letter, or None if the word is split there."""
        word = f"a{letter}a"
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        pieces = (
            splitter.pre_tokenize_str(
                normalizer.normalize_str(word) if normalizer else word
            )
            if splitter
            else []
        )
        return pieces[0][0][1:-1] if len(pieces) == 1 else None


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _concat_word_token_ids(words: Words, vocabulary_ids: pa.Array) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(words.bounds, vocabulary_ids.take(words.ids)), b""
    )
