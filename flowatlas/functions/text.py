"""String expressions for type names, conditions and the ETL tool's formula language."""

from __future__ import annotations

_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"
_QUOTED_TEXT = r"'[^']*+'?"
_CALL = rf"(?<!{_WORD_CHARACTER})({_WORD_CHARACTER}++)[ \t\r\n]*+\("
_INVALID_ESCAPE = r"%(?!\p{XDigit}{2})"
# The Unicode replacement character that decoders substitute for invalid bytes, literal and percent-encoded.
_REPLACEMENT_CHAR = r"\x{FFFD}"
_EXPLICIT_REPLACEMENT_CHAR = rf"(?i){_REPLACEMENT_CHAR}|%EF%BF%BD"


def literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_before(text: str, separator: str) -> str:
    """Return the substring before the first ``separator``, or '' if it is not found."""
    return f"left({text}, instr({text}, {literal(separator)}) - 1)"


def text_after(text: str, separator: str) -> str:
    """Return the substring after the first ``separator``, or the whole string if it is not found."""
    position = f"instr({text}, {literal(separator)})"
    return f"substr({text}, if({position} > 0, {position} + {len(separator)}, 1))"


def first_word(text: str) -> str:
    """Return the substring before the first space, or the whole string if that is shorter than two characters."""
    return f"if(instr({text}, ' ') > 2, {text_before(text, ' ')}, {text})"


def join_with_arrow(src: str, dst: str) -> str:
    """Return ``src->dst``, or null if either side is null."""
    return f"concat({src}, '->', {dst})"


def truncate_with_ellipsis(text: str, width: int) -> str:
    """Truncate a string longer than ``width`` characters to that width, including a trailing '...'."""
    return (
        f"if(length({text}) > {width:d}, left({text}, {width - 3:d}) || '...', {text})"
    )


def form_decode(text: str) -> str:
    """Decode a form-encoded string, leaving it unchanged if it contains a malformed escape or invalid UTF-8."""
    decoded = f"try_url_decode({text})"
    expected_count = f"regexp_count({text}, {literal(_EXPLICIT_REPLACEMENT_CHAR)})"
    is_lossless = (
        f"regexp_count({decoded}, {literal(_REPLACEMENT_CHAR)}) = {expected_count}"
    )
    return f"if({text} NOT RLIKE {literal(_INVALID_ESCAPE)} AND {is_lossless}, {decoded}, {text})"


def words(formula: str) -> str:
    """Extract a formula's distinct tokens of letters, digits and underscores, ignoring string literals."""
    return f"array_distinct(regexp_extract_all({_mask_quoted_text(formula)}, {literal(_WORD_CHARACTER + '++')}, 0))"


def extract_function_names(formula: str) -> str:
    """Extract the function name of each call in a formula, including nested calls and ignoring string literals."""
    return f"regexp_extract_all({_mask_quoted_text(formula)}, {literal(_CALL)}, 1)"


def _mask_quoted_text(formula: str) -> str:
    return f"regexp_replace({formula}, {literal(_QUOTED_TEXT)}, '?')"
