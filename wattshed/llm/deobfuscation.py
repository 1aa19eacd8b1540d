"""Text deobfuscation with a noisy channel model.

The channel substitutes symbols for letters ("1d10t"), inserts gaps ("i d i o t") and repeats letters
("idiooot"). Each span with any of these patterns is expanded into a lattice of candidates, and Viterbi decoding
finds the lowest-cost path under the channel model and a character language model trained on the corpus.
"""

import re
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.columns import limit_arrow_batch_size, sanitize_text

# Candidate letters for each leetspeak character.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "!": "il",
    "|": "il",
    "*": "aeiou",
}

# Cyrillic and Greek homoglyphs, and their Latin equivalents.
_LOOK_ALIKES = "аеіјкмнорсѕтухαεικνορτυ"
_LOOKS_LIKE = "aeijkmhopcstyxaeikvoptu"
_HOMOGLYPH_TO_LATIN = str.maketrans(_LOOK_ALIKES, _LOOKS_LIKE)
_HOMOGLYPHS_NEXT_TO_LATIN = re.compile(
    f"(?<=[a-z])[{_LOOK_ALIKES}]+|(?<![{_LOOK_ALIKES}])[{_LOOK_ALIKES}]++(?=[a-z])"
)

_PUNCTUATION_MARKS = "!|*"
_IS_JOINER = bytes(byte in b".-_" for byte in range(256))
_MAX_GAP_WIDTH = 3

# Channel costs in nats: a leet character as punctuation, the less likely decoding of a gap, and a repeated letter.
_PUNCTUATION_COST = 7.0
_GAP_COST = 4.0
_REPEAT_COST = 3.0
# Flag a double letter if, given the preceding character, it is less likely in the corpus than under the channel.
_RARE_DOUBLING_THRESHOLD = np.exp(-_REPEAT_COST)
_ORDER, _SYMBOL_BITS = 4, 5
_ALPHABET_SIZE = 1 << _SYMBOL_BITS
_CONTEXT_MASK = _ALPHABET_SIZE ** (_ORDER - 1) - 1
_REMEMBERED_STRETCHES = 100_000
_LONGEST_REMEMBERED = 40

# Model symbol for each UTF-8 byte: 0 for word boundaries, 1 to 26 for a-z, and five buckets for other letters.
_BYTE_TO_SYMBOL = bytes(
    byte - 96 if 97 <= byte <= 122 else 27 + byte % 5 if byte > 127 else 0
    for byte in range(256)
)
_LEAD_BYTES = bytes(range(0xC0, 0x100))
_LETTERS_ONLY = bytes(byte if _BYTE_TO_SYMBOL[byte] else 32 for byte in range(256))
# Latin-1 character classes: letter, leet character, leet character that is usually trailing punctuation, or gap.
_LETTER, _SIGN, _MARK, _GAP = b"lsm "
_BYTE_TO_KIND = bytes(
    (
        _LETTER
        if char.isalpha()
        else _MARK if char in _PUNCTUATION_MARKS else _SIGN if char in LEET else _GAP
    )
    for char in map(chr, range(256))
)
_SPAN_PATTERN = re.compile(rb"(?:[^ ] {1,%d}){2,}[^ ](?= )|[^ ]+" % _MAX_GAP_WIDTH)
_UNUSUAL_CHAR_PATTERN = re.compile("[^\x00-\x7fß-öø-ÿ]")

LatticeSlot = list[tuple[str, float]]


class Deobfuscator:
    """Deobfuscates text with an interpolated character 4-gram model whose context resets at word boundaries."""

    def __init__(self, counts: np.ndarray):
        self._costs = array("f", -np.log(_estimate_ngram_probabilities(counts)).ravel())
        trigram_counts = counts.reshape(
            -1, _ALPHABET_SIZE, _ALPHABET_SIZE, _ALPHABET_SIZE
        ).sum(axis=0)
        is_rare = trigram_counts.diagonal(
            axis1=1, axis2=2
        ) <= _RARE_DOUBLING_THRESHOLD * trigram_counts.sum(axis=2)
        symbols = np.frombuffer(_BYTE_TO_SYMBOL, np.uint8)
        self._rarely_doubled = is_rare[np.ix_(symbols, symbols)] & (
            np.arange(256) < 128
        )
        self._restored: dict[str, str] = {}

    @classmethod
    def fit(cls, documents: DataFrame) -> "Deobfuscator":
        """Fit on the character 4-grams of each full ``text``. At most 32 ** 4 counts are collected to the driver."""
        limit_arrow_batch_size(documents.sparkSession)
        partial_counts = documents.select(sanitize_text("text")).mapInArrow(
            _count_ngrams, "gram bigint, count bigint"
        )
        totals = (
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(_ALPHABET_SIZE**_ORDER)
        counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
        return cls(counts)

    def restore(self, text: str) -> str:
        """Return the lowercased text with obfuscated words restored and non-letters replaced by spaces."""
        text = _normalize_text(text)
        parts = []
        prev_end = 0
        for start, end in _find_obfuscated_spans(text, self._rarely_doubled):
            parts += text[prev_end:start], self._read(text[start:end])
            prev_end = end
        return (
            "".join([*parts, text[prev_end:]])
            .encode()
            .translate(_LETTERS_ONLY)
            .decode()
        )

    def _read(self, span: str) -> str:
        if len(span) > _LONGEST_REMEMBERED:
            return self._decode(_build_lattice(span))
        if span not in self._restored:
            if len(self._restored) >= _REMEMBERED_STRETCHES:
                self._restored.clear()
            self._restored[span] = self._decode(_build_lattice(span))
        return self._restored[span]

    def _decode(self, lattice: Iterator[LatticeSlot]) -> str:
        """Find the lowest-cost path by Viterbi decoding. States are n-gram contexts; paths use backpointers."""
        costs, states = self._costs, {0: (0.0, None)}
        for slot in lattice:
            next_states = {}
            for letters, channel_cost in slot:
                symbols = _encode_symbols(letters)
                for context, (cost, path) in states.items():
                    cost += channel_cost
                    for symbol in symbols:
                        ngram = context << _SYMBOL_BITS | symbol
                        cost += costs[ngram]
                        context = symbol and ngram & _CONTEXT_MASK
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = cost, (letters, path)
            states = next_states
        decoded, path = [], states[0][1]
        while path:
            letters, path = path
            decoded.append(letters)
        return "".join(reversed(decoded)).strip()


def _build_lattice(span: str) -> Iterator[LatticeSlot]:
    """Yield the candidates and channel costs for each gap and each run of one character, then a word boundary.

    In spaced-out text, the narrowest gaps usually fall within a word. Any other gap is usually a word boundary.
    """
    runs = groupby(
        span.rstrip(_PUNCTUATION_MARKS),
        lambda char: char if char.isalpha() or char in LEET else " ",
    )
    runs = [(char, len(list(run))) for char, run in runs]
    gap_widths = [run_length for char, run_length in runs if char == " "]
    inner_gap = (
        min(gap_widths, default=0) if len(runs) <= 2 * len(gap_widths) + 1 else 0
    )
    for char, run_length in runs:
        if char == " ":
            yield [
                ("", _GAP_COST * (run_length > inner_gap)),
                (" ", _GAP_COST * (run_length == inner_gap)),
            ]
        else:
            lengths = range(1, min(run_length, 2 if run_length > 3 else 3) + 1)
            slot = [
                (letter * n, _REPEAT_COST * (n < run_length))
                for letter in LEET.get(char, char)
                for n in lengths
            ]
            yield slot + [(" ", _PUNCTUATION_COST)] * (char in LEET) + [
                ("", _REPEAT_COST)
            ] * (char == "*")
    yield [(" ", 0.0)]


def _find_obfuscated_spans(
    text: str, rarely_doubled: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield spans with leetspeak, embedded dots or dashes, unusual repeats, or 3 or more spaced-out characters."""
    padded = b" " + text.encode("latin-1", "replace") + b" " * 6
    kind_bytes = bytearray(padded.translate(_BYTE_TO_KIND))
    codes = np.frombuffer(padded, np.uint8)
    kinds = np.frombuffer(kind_bytes, np.uint8)
    is_letter = kinds == _LETTER
    is_gap = kinds == _GAP
    in_word = ~is_gap
    is_doubled = codes[:-1] == codes[1:]
    is_leet = in_word & ~is_letter
    is_joiner = np.frombuffer(padded.translate(_IS_JOINER), bool)
    prev, at0, at1, at2, at3, at4 = (
        slice(offset, offset + len(text)) for offset in range(6)
    )
    ends_in_leet = (kinds[at1] == _SIGN) & ~(is_leet[at2] & is_leet[at3])
    is_split_word = (
        in_word[at0] & in_word[at1] & is_joiner[at2] & in_word[at3] & in_word[at4]
    )
    kinds[at2][is_split_word] = _SIGN
    is_suspicious = (
        is_split_word | is_leet[at0] & is_letter[at1] | is_letter[at0] & ends_in_leet
    )

    doubles = np.flatnonzero(is_letter[at0] & is_doubled[at0])
    is_suspicious[doubles] |= (
        is_doubled[at1][doubles]
        | rarely_doubled[codes[prev][doubles], codes[at0][doubles]]
    )
    starts = np.flatnonzero(is_gap[prev] & in_word[at0])
    is_single_char = is_gap[at1][starts]
    is_spaced = (
        is_single_char[:-1]
        & is_single_char[1:]
        & (starts[1:] - starts[:-1] <= _MAX_GAP_WIDTH + 1)
    )
    is_suspicious[starts[:-2][is_spaced[:-1] & is_spaced[1:]]] = True

    end = 0
    for pos in (np.flatnonzero(is_suspicious) + 1).tolist():
        if pos >= end:
            start, end = _SPAN_PATTERN.match(
                kind_bytes, kind_bytes.rfind(b" ", 0, pos) + 1
            ).span()
            if kind_bytes.find(_LETTER, start, end) >= 0:
                yield start - 1, end - 1


def _normalize_text(text: str) -> str:
    """Lowercase and NFKC-normalize the text, drop invisible characters and replace rare symbols with spaces.

    Homoglyphs adjacent to a Latin letter are mapped to their Latin equivalents.
    """
    lowered = text.lower()
    if lowered.isascii() or not _UNUSUAL_CHAR_PATTERN.search(lowered):
        return lowered
    normalized = _UNUSUAL_CHAR_PATTERN.sub(
        _normalize_character, unicodedata.normalize("NFKC", text).lower()
    )
    return _HOMOGLYPHS_NEXT_TO_LATIN.sub(
        lambda found: found[0].translate(_HOMOGLYPH_TO_LATIN), normalized
    )


def _normalize_character(found: re.Match) -> str:
    category = unicodedata.category(found[0])
    return found[0] if category[0] in "LM" else "" if category == "Cf" else " "


def _encode_symbols(text: str) -> bytes:
    return text.encode().translate(_BYTE_TO_SYMBOL, _LEAD_BYTES)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_ALPHABET_SIZE**_ORDER, np.int64)
    padding = " " * _ORDER
    for batch in batches:
        symbols = np.frombuffer(
            _encode_symbols(
                padding.join(["", *map(_normalize_text, batch[0].to_pylist()), ""])
            ),
            np.uint8,
        )
        ngrams = np.zeros(len(symbols) - _ORDER + 1, np.uint32)
        for offset in range(_ORDER):
            ngrams <<= _SYMBOL_BITS
            ngrams |= symbols[offset : offset + len(ngrams)]
        counts += np.bincount(ngrams, minlength=len(counts))
    observed = np.flatnonzero(counts)
    yield pa.record_batch([observed, counts[observed]], ["gram", "count"])


def _estimate_ngram_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate the conditional probability of each 4-gram's last symbol, ignoring context before the word start."""
    ngrams = np.arange(len(counts))
    for offset in range(1, _ORDER - 1):
        starts_word = ngrams >> _SYMBOL_BITS * offset & _ALPHABET_SIZE - 1 == 0
        ngrams[starts_word] &= _ALPHABET_SIZE**offset - 1
    table = np.bincount(ngrams, counts * (ngrams > 0), len(counts)).reshape(
        (_ALPHABET_SIZE,) * _ORDER
    )
    probabilities = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
    for n_summed_axes in reversed(range(_ORDER)):
        marginal_counts = table.sum(axis=tuple(range(n_summed_axes)))
        total = marginal_counts.sum(axis=-1, keepdims=True)
        backoff = 10 + total / 20
        probabilities = (marginal_counts + backoff * probabilities) / (total + backoff)
    probabilities.flat[0] = 1
    return probabilities
