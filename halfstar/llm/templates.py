"""Convert texts to templates: lowercase words with typed slots for numbers, names and units."""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from halfstar.llm.hashing import mix64, span_hashes, window_hashes

# Each token is packed into one integer: its kind in the low two bits, its value hash in the rest.
PLAIN, NUMBER, UNIT, NAME = range(4)
KIND_BITS = 2

# Template variants: mask all slots, mask only numbers and units, or mask nothing.
WITH_NAMES, WITHOUT_NAMES, LITERAL = range(3)

# Parallel arrays of token span starts, exclusive ends and hashes.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray]

# English words for numbers, and for units of length, mass, volume, time and money.
NUMBER_WORDS = frozenset(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion".split()
)
UNIT_WORDS = frozenset(
    "mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre "
    "inch inches foot feet ft yard mile mph kph mg g kg gram kilogram ounce oz pound lb ton tonne "
    "ml liter litre gallon pint cup second sec minute min hour hr day week month year "
    "$ € £ ¥ % cent dollar euro percent degree".split()
)

# Inclusive code point ranges of scripts written without spaces, where each character is a syllable
# or a word: Han, kana, Bopomofo and Yi.
_UNSPACED_RANGES = (
    (0x3005, 0x312F),
    (0x31A0, 0xA4CF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x1AFF0, 0x1B16F),
    (0x20000, 0x3FFFF),
)

_PLACEHOLDERS = mix64(np.arange(2**KIND_BITS, dtype=np.uint64))
_OTHER, _JOINER, _LETTER, _DIGIT, _SIGN, _UNSPACED = range(6)


class Tokenizer:
    """Split text into tokens: letter sequences, numbers like `3,500.5`, and unit symbols.

    Punctuation and whitespace are dropped. Characters are classified by vectorised table lookup.
    Chinese and Japanese have no spaces between words, so each of their characters is a token.
    """

    def __init__(self):
        code_points = np.arange(0x110000, dtype="<u4")
        code_points[0xD800:0xE000] = ord(" ")
        characters = code_points.view("<U1")
        self._classes = np.where(
            np.strings.isalpha(characters), _LETTER, _OTHER
        ).astype(np.uint8)
        for first, last in _UNSPACED_RANGES:
            script_classes = self._classes[first : last + 1]
            script_classes[script_classes == _LETTER] = _UNSPACED
        self._classes[np.strings.isdecimal(characters)] = _DIGIT
        self._classes[_code_points(".,:/")] = _JOINER
        self._classes[_code_points("$€£¥%")] = _SIGN
        self._kinds = np.where(np.strings.isupper(characters), NAME, PLAIN).astype(
            np.uint8
        )
        self._kinds[self._classes == _DIGIT] = NUMBER
        case_folded = pc.utf8_lower(
            pc.utf8_upper(code_points.tobytes().decode("utf-32-le"))
        )
        self._folded = _code_points(case_folded.as_py())

        plurals = {f"{unit}s": unit for unit in UNIT_WORDS if unit.isalpha()}
        vocab = {}
        for word in (*NUMBER_WORDS, *UNIT_WORDS, *plurals):
            (word_hash, lemma_hash), _ = self._words(
                f"{word} {plurals.get(word, word)}"
            )
            vocab[word_hash] = lemma_hash << KIND_BITS | (
                NUMBER if word in NUMBER_WORDS else UNIT
            )
        self._spellings, self._known = np.array(sorted(vocab.items())).T.copy()

    def __call__(self, text: str) -> np.ndarray:
        hashes, kinds = self._words(text)
        vocab_indices = self._spellings[:-1].searchsorted(hashes)
        in_vocab = self._spellings.take(vocab_indices) == hashes
        return np.where(
            in_vocab, self._known.take(vocab_indices), hashes << KIND_BITS | kinds
        )

    def _words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's case-insensitive hash and the kind of its first character."""
        code_points = _code_points(f" {text.replace('ß', 'ss')} ")
        classes = self._classes.take(code_points)
        is_digit, inner = classes == _DIGIT, classes[1:-1]
        inner[(inner == _JOINER) & is_digit[:-2] & is_digit[2:]] = _DIGIT
        boundaries = (
            (classes[1:] != classes[:-1]) | (classes[1:] == _UNSPACED)
        ).nonzero()[0] + 1
        token_indices = (classes.take(boundaries) > _JOINER).nonzero()[0]
        starts = boundaries.take(token_indices)
        ends = boundaries.take(token_indices + 1)
        hashes = span_hashes(self._folded.take(code_points), starts, ends) >> KIND_BITS
        return hashes, self._kinds.take(code_points.take(starts))


class Template:
    """A text's three template variants (`readings`), in which each token is a slot or a word.

    Any capitalised word may be a name. Since a duplicate may also differ in case, these words are
    masked in one variant and kept in another. The literal variant keeps every value.
    """

    def __init__(self, tokens: np.ndarray, width: int):
        self._width = width
        self._least_words = width - width // 2
        self._kinds = kinds = (tokens & 2**KIND_BITS - 1).view(np.int64)
        placeholders = _PLACEHOLDERS.take(kinds)
        values = tokens >> KIND_BITS
        is_plain = kinds == PLAIN
        self._is_word = is_plain, is_plain | (kinds == NAME)
        self.readings = [
            *(np.where(is_word, values, placeholders) for is_word in self._is_word),
            values,
        ]

    def windows(self) -> Iterator[tuple[int, Spans]]:
        """Yield (variant, spans) pairs for partial matching. Spans have at least `width` tokens.

        A window of only slots would match any list of numbers. Windows that are more than half
        slots are therefore extended until they have enough words, and also hashed literally.
        """
        for variant in (WITH_NAMES, WITHOUT_NAMES):
            has_enough_words = self._wordy(variant)
            yield variant, self._chosen_windows(variant, has_enough_words)
            if not has_enough_words.all():
                yield variant, self._stretched_windows(variant)
                if variant == WITHOUT_NAMES:
                    yield LITERAL, self._chosen_windows(LITERAL, ~has_enough_words)

    def whole_readings(self) -> list[int]:
        """Return the variants to match in full, because windows may miss some of their slots."""
        is_short = len(self._kinds) < self._width
        variants_with_words = [
            v for v in (WITH_NAMES, WITHOUT_NAMES) if self._is_word[v].any()
        ]
        if is_short:
            return variants_with_words or [LITERAL]
        return [
            variant for variant in variants_with_words if not self._wordy(variant).all()
        ]

    def is_mostly_names(self) -> bool:
        """Return whether masking names leaves so few words that the text could match any title."""
        has_few_words = self._is_word[WITH_NAMES].sum() < self._least_words
        return bool(
            has_few_words and 2 * (self._kinds == NAME).sum() > len(self._kinds)
        )

    def family(self, variant: int) -> bytes:
        """Return a grouping key shared by texts that differ only in this variant's slot values."""
        parts = (
            bytes([variant]),
            self.readings[variant].tobytes(),
            self._kinds.tobytes(),
        )
        return xxh3_128_digest(b"".join(parts))

    def slots(self, start: int, end: int) -> np.ndarray:
        """Return the offsets of numbers, units and capitalised words within a span."""
        return (self._kinds[start:end] != PLAIN).nonzero()[0]

    def _wordy(self, variant: int) -> np.ndarray:
        n_words = np.concatenate(([0], self._is_word[variant].cumsum()))
        return n_words[self._width :] - n_words[: -self._width] >= self._least_words

    def _chosen_windows(self, variant: int, mask: np.ndarray) -> Spans:
        starts = mask.nonzero()[0]
        hashes = window_hashes(self.readings[variant], self._width)
        return starts, starts + self._width, hashes.take(starts)

    def _stretched_windows(self, variant: int) -> Spans:
        word_offsets = self._is_word[variant].nonzero()[0]
        ends = word_offsets[self._least_words - 1 :] + 1
        extended_indices = (ends - word_offsets[: len(ends)] > self._width).nonzero()[0]
        starts = word_offsets.take(extended_indices)
        ends = ends.take(extended_indices)
        return starts, ends, span_hashes(self.readings[variant], starts, ends)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
