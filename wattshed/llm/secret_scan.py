"""Credential detection using regex patterns and a compressibility test.

Identifiers consist of common words or recur nearby, so they compress well given a dictionary of those words and
the surrounding context. Random keys do not. Each long string that follows a sensitive keyword is therefore
compressed after its context, using zstandard with a dictionary trained on identifiers, and is flagged if it adds
nearly one byte per character. Scanning is a map-only operation.
"""

import random
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cached_property, partial

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.columns import batched_udf, sanitize_text

SECRET_KINDS = ("assign", "access", "hex", "novel")
NOVEL_BYTES_PER_CHARACTER = 0.8
DICTIONARY_WORDS = 2_000

# Common words in the identifiers, paths and placeholders that appear near credentials.
IDENTIFIER_WORDS = """
access account address admin algorithm api app application args attribute auth authentication authorization azure
base bearer bucket buffer builder bytes cache callback certificate change changeme class client cloud cluster code
column com config configuration confirm connection console constant content context controller cookie count create
credential credentials current custom data database decode decrypt default delete description dev development digest
directory document domain dummy element email empty enabled encode encoded encrypt encrypted encryption endpoint env
environ environment error event example exception expiration expired factory false field file filename filter foreign
format from function generate generator get getenv github global google handler hash hashed header helper here hidden
home host http https identifier identity index input insert instance internal invalid item json key keys keystore
label length list load local localhost location login manager master max message method min missing model name new
none null number oauth object old option options org output param parameter parse partition passphrase password path
payload pem placeholder policy prefix primary private process production profile project properties property provider
proxy public query random read redacted reference refresh region registry replace repository request required reset
resolve resource response result root sample secret secrets secure security server service session set settings
shared signature signing source storage store string system temporary test text this timeout token true type
undefined unique update url user username util utils validate validation validator value variable vault verify
version with your
""".split()

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")
_MIN_ASSIGNED_LENGTH = 12

# Keywords that often precede a credential, and the token prefixes of well-known services.
_SENSITIVE_WORDS = b"access api auth bearer credential key pass private pwd salt secret session signature token".split()
_TOKEN_PREFIXES = (
    b"aiza eyj gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ rk_ sk- sk_ xox".split()
)
# Maximum distance from a sensitive keyword to a candidate's start, and the context size on each side.
_REACH, _SURROUNDINGS = 40, 256
_CANDIDATE = re.compile(
    r"""[:=]\x20?["']([^\s"']{12,})["']|(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{16,}={0,2})""",
    re.ASCII,
)
_URL_PASSWORD = re.compile(r"://[^\s:/@]*:([^\s/@]{8,})@")
_PROSE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# On long strings zstandard adapts to the alphabet, so random digits approach half a byte each.
_ADAPTATION_BYTES = 12
# Compressible padding. Without it, zstandard stores short inputs uncompressed.
_PREAMBLE = "#" * 48

Span = tuple[str, int, int]


class SecretScanner:
    """Scans text for secrets using a zstandard dictionary trained on identifiers built from ``words``."""

    def __init__(
        self,
        words: Iterable[str] = IDENTIFIER_WORDS,
        novelty_threshold: float = NOVEL_BYTES_PER_CHARACTER,
    ):
        self._dictionary = _train_dictionary(sorted(set(words)))
        self._novel_from = novelty_threshold

    @classmethod
    def fit(
        cls, documents: DataFrame, max_words: int = DICTIONARY_WORDS
    ) -> "SecretScanner":
        """Extend the default vocabulary with the corpus words found in the most distinct identifiers (at least 3)."""
        identifier_pattern = r"\b[A-Za-z][a-z]++(?:_|[A-Z][a-z])\w*+|\b[A-Z]++_\w++"
        identifiers = F.regexp_extract_all(
            sanitize_text("text"), F.lit(identifier_pattern), 0
        )
        names = documents.select(F.explode_outer(identifiers).alias("name")).distinct()
        words = names.select(
            F.explode(
                F.regexp_extract_all("name", F.lit("[A-Z]?[a-z]{4,16}|[A-Z]{5,16}"), 0)
            )
        )
        counts = (
            words.groupBy(F.lower("col").alias("word"))
            .count()
            .filter(F.col("count") >= 3)
        )
        top_words = counts.orderBy(F.desc("count"), "word").limit(max_words).collect()
        return cls([*IDENTIFIER_WORDS, *(row.word for row in top_words)])

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_compressor"
        }

    @cached_property
    def _compressor(self) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(self._dictionary)
        dictionary.precompute_compress(level=19)
        return zstandard.ZstdCompressor(
            level=19, dict_data=dictionary, write_content_size=False
        )

    def marginal_bytes(self, candidate: str, context: str = "") -> int:
        """Return the increase in compressed size, in bytes, when ``candidate`` is appended to ``context``."""
        baseline_size, combined_size = (
            len(
                self._compressor.compress(
                    f"{_PREAMBLE}{context}\n{part}\n{_PREAMBLE}".encode()
                )
            )
            for part in ("", candidate)
        )
        return combined_size - baseline_size

    def scan(self, text: str, whole_assignments: bool = False) -> list[Span]:
        """Return (kind, start, end) spans, sorted by start and then in ``SECRET_KINDS`` order.

        Offsets are in code points and the end is exclusive. An ``assign`` span covers the assigned value. With
        ``whole_assignments`` it starts at the keyword instead.
        """
        lowered = text.encode("ascii", "replace").lower()
        anchors = [
            start + len(word)
            for word in _SENSITIVE_WORDS
            for start in _find_occurrences(word, lowered)
        ]
        assignments = _ASSIGNMENT.finditer(text) if anchors else ()
        group = 0 if whole_assignments else 2
        spans = [
            ("assign", *match.span(group))
            for match in assignments
            if len(match[2]) >= _MIN_ASSIGNED_LENGTH
        ]
        spans += [("access", *match.span()) for match in _ACCESS_KEY.finditer(text)]
        spans += [("hex", *match.span()) for match in _HEX.finditer(text)]
        anchors += [
            start
            for prefix in _TOKEN_PREFIXES
            for start in _find_occurrences(prefix, lowered)
        ]
        spans += [
            ("novel", *span) for span in set(self._novel_spans(text, sorted(anchors)))
        ]
        return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))

    def redact(self, text: str, marker: str) -> str:
        """Replace each detected span with ``marker``, merging overlapping and adjacent spans."""
        parts, cursor = [], 0
        for _, start, end in self.scan(text):
            if start > cursor or not parts:
                parts += text[cursor:start], marker
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def _novel_spans(self, text: str, anchors: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the spans of incompressible URL passwords and long non-prose strings shortly after an anchor.

        ``anchors`` holds the sorted offsets of sensitive keywords and token prefixes. A string that directly
        follows a secret, such as the next line of a private key, is also checked.
        """
        yield from (
            match.span(1)
            for match in _URL_PASSWORD.finditer(text)
            if self._is_novel(text, *match.span(1))
        )
        secret_end = -_REACH
        for match in _CANDIDATE.finditer(text, anchors[0]) if anchors else ():
            start, end = match.span(match.lastindex)
            anchor = anchors[bisect_right(anchors, start) - 1]
            if start - anchor > _REACH and start - secret_end > 2:
                continue
            is_assigned = (
                text[max(start - 3, 0) : start].rstrip().endswith(tuple("\"'`=:"))
            )
            if (
                is_assigned or not _PROSE_WORD.fullmatch(text, start, end)
            ) and self._is_novel(text, start, end):
                secret_end = end
                yield start, end

    def _is_novel(self, text: str, start: int, end: int) -> bool:
        # Mask copies of the candidate in its context, or a repeated key would compress well and be missed.
        candidate, size = text[start:end], end - start
        before = text[max(start - size - _SURROUNDINGS, 0) : start].replace(
            candidate, " " * size
        )[-_SURROUNDINGS:]
        after = text[end : end + size + _SURROUNDINGS].replace(candidate, " " * size)[
            :_SURROUNDINGS
        ]
        min_bytes = min(self._novel_from * size, size / 2 + _ADAPTATION_BYTES)
        return all(
            self.marginal_bytes(form, before + after) >= min_bytes
            for form in {candidate, candidate.lower()}
        )


def find_secrets(
    documents: DataFrame, scanner: SecretScanner, whole_assignments: bool = False
) -> DataFrame:
    """Add or replace a ``secrets`` column with the spans (``kind``, ``start``, ``end``) in each full ``text``.

    ``assign`` is a value of 12 or more characters assigned to a password, secret, token or API key, ``access`` an
    access key ID, ``hex`` 16 or more hexadecimal digits, and ``novel`` an incompressible string in a sensitive
    context. Spans may overlap. Null or empty text has no spans. Rows are scanned independently, including
    duplicates. With ``whole_assignments``, an ``assign`` span runs from the keyword to the end of the value.
    """
    scan_text = partial(scanner.scan, whole_assignments=whole_assignments)
    scan_udf = batched_udf(
        scan_text, "array<struct<kind:string,start:bigint,end:bigint>>"
    )
    return documents.withColumn("secrets", scan_udf(sanitize_text("text")))


def redact_secrets(
    documents: DataFrame, scanner: SecretScanner, marker: str = "<SECRET>"
) -> DataFrame:
    """Replace the spans that :func:`find_secrets` detects in ``text`` with ``marker``. Null text stays null."""
    redact_udf = batched_udf(lambda text: scanner.redact(text, marker), "string")
    return documents.withColumn(
        "text", F.when(F.col("text").isNotNull(), redact_udf(sanitize_text("text")))
    )


def _find_occurrences(word: bytes, text: bytes) -> Iterator[int]:
    start = text.find(word)
    while start >= 0:
        yield start
        start = text.find(word, start + 1)


def _train_dictionary(words: list[str]) -> bytes:
    """Train a zstandard dictionary (content and entropy tables) on ``words`` in common naming styles."""
    rng = random.Random(0)
    styles = [
        (str.lower, "_"),
        (str.upper, "_"),
        (str.title, ""),
        (str.lower, "-"),
        (str.lower, "/"),
        (str.lower, " "),
    ]

    def make_name() -> str:
        apply_case, separator = rng.choice(styles)
        return separator.join(map(apply_case, rng.choices(words, k=rng.randint(1, 4))))

    samples = [
        f'{make_name()} = {make_name()}("{make_name()}")\n'.encode()
        for _ in range(12 * len(words) + 500)
    ]
    dict_size = 8 * sum(map(len, words)) + 1024
    return zstandard.train_dictionary(
        dict_size, samples, k=32, d=6, level=19
    ).as_bytes()
