"""Byte-level BPE encoding and decoding with tiktoken and a rank file."""

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.frames import per_text_udf, unicode_text, with_struct_fields

# GPT-2 pre-tokenization pattern. Each match (pre-token) is encoded independently.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A pre-token never continues from non-whitespace into whitespace, or from a letter or digit into
# punctuation, so splitting a text at these boundaries does not change its tokenization.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \t-\r]|(?<=[^\W_])[!-/:-@\[-`{-~、。，]")

# Cap the vocabulary size because it is broadcast. The largest public ones have 200,000 ranks.
MAX_RANKS = 2**20


class Vocabulary:
    """Broadcast BPE ranks, compiled into a tiktoken encoding once per task."""

    def __init__(self, ranks: Broadcast, chunk_chars: int):
        self._ranks = ranks
        self._chunk_chars = chunk_chars
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def encode(self, text: str) -> np.ndarray:
        """Encode a text of any length into token ids."""
        return np.concatenate(
            [np.array(self._ids(chunk), "<i4") for chunk in self._chunks(text)]
        )

    def decode(self, token_ids: Sequence[int | None]) -> bytes | None:
        """Decode token ids into bytes, or return None if any id is not in the vocabulary."""
        try:
            return self._encoding(PRETOKENIZE_PATTERN).decode_bytes(token_ids)
        except (KeyError, OverflowError, TypeError):
            return None

    def round_trip(self, text: str) -> tuple[bytes, bytes]:
        """Return the token ids packed as little-endian 32-bit integers, and the decoded bytes."""
        token_ids = self.encode(text)
        step = self._chunk_chars
        decoded = (
            self.decode(token_ids[i : i + step].tolist())
            for i in range(0, len(token_ids), step)
        )
        return token_ids.tobytes(), b"".join(decoded)

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SAFE_SPLIT_PATTERN.search(text, start + self._chunk_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _ids(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self._chunk_chars:
            return self._encoding(PRETOKENIZE_PATTERN).encode_ordinary(chunk)
        # A very long pre-token can overflow tiktoken's regex stack, so pre-tokenize here instead.
        no_split_encoding = self._encoding("(?s).+")
        matches = regex.finditer(PRETOKENIZE_PATTERN, chunk)
        return [
            rank
            for match in matches
            for rank in no_split_encoding.encode_ordinary(match[0])
        ]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "ranks",
                pat_str=pattern,
                mergeable_ranks=self._ranks.value,
                special_tokens={},
            )
        return self._encodings[pattern]


@dataclass(frozen=True)
class BytePairCodec:
    """Encodes text to token ids and decodes them, row by row and without a shuffle.

    Special tokens are treated as ordinary text. Null text is treated as empty and produces no ids,
    and invalid UTF-8 is encoded as U+FFFD. Duplicate rows are preserved, and empty input returns
    no rows.
    """

    vocabulary: Vocabulary

    @classmethod
    def load(
        cls, spark: SparkSession, rank_file: str, chunk_chars: int = 2**15
    ) -> "BytePairCodec":
        """Load a file with one base64 token and its rank per line. Only the driver needs the file.

        Long texts are encoded in chunks of about `chunk_chars` characters, with the same result.
        """
        with open(rank_file, encoding="ascii") as file:
            lines = list(islice(filter(str.strip, file), MAX_RANKS + 1))
        if len(lines) > MAX_RANKS:
            raise ValueError(f"the rank file has more than {MAX_RANKS} lines")
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
        }
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        return cls(Vocabulary(spark.sparkContext.broadcast(ranks), chunk_chars))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode `text` into a new `token_ids` array column."""
        encode_udf = per_text_udf(self.vocabulary.encode, "array<int>")
        return docs.withColumn("token_ids", encode_udf(unicode_text()))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `token_ids` into a new binary `decoded` column, which may end mid-character.

        A null array is treated as empty. An array containing a null or unknown id decodes to null.
        """
        decode_udf = per_text_udf(self.vocabulary.decode, "binary")
        return df.withColumn("decoded", decode_udf(F.coalesce("token_ids", F.array())))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass. Adds `packed_ids` (little-endian uint32) and `decoded`."""
        round_trip_udf = per_text_udf(
            self.vocabulary.round_trip, "struct<packed_ids: binary, decoded: binary>"
        )
        return with_struct_fields(
            docs, round_trip_udf(unicode_text()), ["packed_ids", "decoded"]
        )
