"""Detect credentials with regex rules and sliding-window Shannon entropy, in pure Spark SQL.

Each row is processed independently, so the scan needs no shuffle and no Python on the executors.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flowatlas.functions.arrays import let
from flowatlas.functions.text import literal
from flowatlas.llm.documents import text_or_empty
from flowatlas.nested import with_columns_once


@dataclass(frozen=True)
class Rule:
    """Regex rule that reports a whole match of ``pattern`` if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A run of characters from ``alphabet`` is a secret if any window reaches ``min_entropy`` bits per character."""

    kind: str
    alphabet: str
    min_entropy: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

WINDOW = 20

# Ordered narrowest alphabet first. A random 20-character window has about 3.4 bits per character in hexadecimal
# and 4.0 in Base64; long words stay below 3.8.
CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 3.8
    ),
)

# Common high-entropy false positives.
ALLOW_LIST = (
    r"^\d+$",  # numbers
    r"^[a-z]*+(?:[A-Z][a-z]{2,}+)*+\d{0,4}$",  # words and camelCase identifiers
    r"^(?:(?:[A-Z]?[a-z]++|[A-Z]++)?+\d{0,4}+(?:[/_-]|$))++$",  # paths and identifiers with separators
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity checksums
    r"(?i)example|placeholder|changeme|dummy|x{6}",  # documentation placeholders
    r"(?i)0123456789|abcdefghij",  # alphabets
)

# Entropy is accumulated in fixed-point arithmetic to avoid floating-point drift along a string.
_FIXED_POINT_SCALE = 1 << 32


def scan(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    window: int = WINDOW,
) -> DataFrame:
    """Return each row's ``doc_id`` and an array of ``secrets`` with ``kind``, ``start``, ``end`` and ``entropy``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Secrets are sorted by start, then by
    kind in the order given; different kinds may overlap. Rules report leftmost non-overlapping matches with a
    null ``entropy``. Character classes report a run's maximum window entropy, skipping runs that match an
    ``allow_list`` pattern or are fully covered by a narrower class. The allow-list does not apply to rules.

    A null or empty text has no secrets. Rows are scanned independently, so duplicates and null ids have no effect.
    """
    detectors = {rule.kind: _find_by_rule(rule) for rule in rules}
    for index, char_class in enumerate(classes):
        narrower_patterns = [
            f"^{_character_class_regex(previous.alphabet)}++$"
            for previous in classes[:index]
        ]
        detectors[char_class.kind] = _find_by_entropy(
            char_class, window, [*narrower_patterns, *allow_list]
        )
    ranked = ", ".join(
        f"transform({spans}, s -> struct(s.start AS start, {rank} AS rank, {literal(kind)} AS kind, s AS span))"
        for rank, (kind, spans) in enumerate(detectors.items())
    )
    secrets = f"""transform(sort_array(concat({ranked})),
        r -> struct(r.kind AS kind, r.start AS start, r.span.end AS end, r.span.entropy AS entropy))"""
    return with_columns_once(
        documents.select("doc_id", text_or_empty().alias("text")), secrets=secrets
    ).drop("text")


def peak_entropy(candidate: str, alphabet: str, window: int) -> str:
    """Build SQL for the maximum entropy (bits per character) of any ``window`` consecutive characters of ``candidate``.

    A window's entropy is ``log2(n) - sum(c * log2(c)) / n`` over its character counts ``c``. Sliding the window
    changes only the counts of the incoming and outgoing characters, so each step updates two terms of the sum.
    """
    terms = [
        round(count * math.log2(count or 1) * _FIXED_POINT_SCALE)
        for count in range(window + 1)
    ]
    deltas = f"array({', '.join(f'{curr - prev}L' for prev, curr in zip(terms, terms[1:], strict=False))})"
    symbols = (
        f"transform(split({candidate}, ''), c -> instr({literal(alphabet)}, c) - 1)"
    )
    transitions = f"""transform(symbols, (symbol, at) -> struct(
        symbol AS enters, coalesce(get(symbols, at - {window}), -1) AS leaves, at >= {window - 1} AS is_full))"""
    total = f"""seen.total + if(move.enters = move.leaves, 0,
        {deltas}[seen.counts[move.enters]] - if(move.leaves < 0, 0, {deltas}[seen.counts[move.leaves] - 1]))"""
    next_state = """struct(
        transform(seen.counts, (n, symbol) -> n + int(symbol = move.enters) - int(symbol = move.leaves)) AS counts,
        total AS total, if(move.is_full, least(seen.lowest, total), seen.lowest) AS lowest)"""
    initial_state = f"struct(array_repeat(0, {len(alphabet)}) AS counts, 0L AS total, {terms[-1]}L AS lowest)"
    min_total = f"aggregate({transitions}, {initial_state}, (seen, move) -> {let('total', total, next_state)}).lowest"
    return f"(log2({window}) - {let('symbols', symbols, min_total)} / {window * _FIXED_POINT_SCALE}D)"


def _find_by_rule(rule: Rule) -> str:
    secret = (
        f"regexp_extract(m.value, {literal(rule.pattern)}, {rule.group})"
        if rule.group
        else "m.value"
    )
    span = "struct(m.end - length(m.value) AS start, m.end AS end, double(NULL) AS entropy)"
    return f"transform(filter({_find_matches(rule.pattern)}, m -> length({secret}) >= {rule.min_length}), m -> {span})"


def _find_by_entropy(
    char_class: CharacterClass, window: int, exclude_patterns: Sequence[str]
) -> str:
    predicate = " AND ".join(
        [
            "true",
            *(f"m.value NOT RLIKE {literal(pattern)}" for pattern in exclude_patterns),
        ]
    )
    candidates = f"filter({_find_matches(f'{_character_class_regex(char_class.alphabet)}{{{window},}}')}, m -> {predicate})"
    entropy = peak_entropy("m.value", char_class.alphabet, window)
    span = (
        f"struct(m.end - length(m.value) AS start, m.end AS end, {entropy} AS entropy)"
    )
    return f"filter(transform({candidates}, m -> {span}), s -> s.entropy >= {char_class.min_entropy}D)"


def _find_matches(pattern: str) -> str:
    """Build SQL for the ``value`` and ``end`` offset of each match in ``text``.

    No built-in function returns the offsets of all matches, so they are derived from the lengths of the matches
    and of the gaps between them.
    """
    gaps = f"if(size(found) = 0, array(), slice(split(text, {literal(pattern)}), 1, size(found)))"
    ends = _prefix_sums(
        f"zip_with({gaps}, found, (gap, value) -> length(gap) + length(value))",
        "size(found)",
    )
    matches = f"zip_with(found, {ends}, (value, place) -> struct(value AS value, place AS end))"
    return let("found", f"regexp_extract_all(text, {literal(pattern)}, 0)", matches)


def _prefix_sums(values: str, count: str) -> str:
    """Build SQL for prefix sums, doubling the stride each pass. Appending one element at a time would be quadratic."""
    next_sums = "transform(sums, (own, at) -> own + coalesce(get(sums, at - shiftleft(1, power)), 0))"
    return f"aggregate(sequence(0, int(log2({count} + 1))), {values}, (sums, power) -> {next_sums})"


def _character_class_regex(alphabet: str) -> str:
    return f"[{re.escape(alphabet)}]"
