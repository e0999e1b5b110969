"""Parse and validate whole XML files in a single pass.

Spark's built-in parser is the fast path for typical files. It has depth and size limits, does not support entities and
misses some malformed input, so rejected and atypical files fall back to
:mod:`flowatlas.sources.strict_xml` within the same task. Both give the same result for any file that both can parse.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from flowatlas.functions.arrays import let
from flowatlas.functions.text import literal
from flowatlas.nested import with_columns_once
from flowatlas.sources.layout import (
    ATTRIBUTE_PREFIX,
    ROOT,
    Layout,
    build_name_tree,
    get_part_names,
    build_projection,
    prune,
    build_xml_schema,
)
from flowatlas.sources.strict_xml import parse_documents

STATUS_VALID = "sound"
IS_VALID = f"status = '{STATUS_VALID}'"

_WRAPPER_TAG = "flowatlas.envelope"

# Matches the XML prolog, with a lookahead that captures the root element's name without its namespace prefix.
_PROLOG = r"""(?sx) \A \x{FEFF}?
    (?: \s++
      | <\?.*?\?>
      | <!--.*?-->
      | <!DOCTYPE (?: [^\[>"']++ | "[^"]*+" | '[^']*+'
                    | \[ (?: <!--.*?--> | <\?.*?\?> | "[^"]*+" | '[^']*+' | [^\]] )*+ \] )*+ >
    )*+
    (?= < (?: [^\s/>:]++ : )? ( [^\s/>]++ ) )"""

# The fast path requires a prolog with at most a standard declaration, comments and a DTD reference. The file must
# also end with a tag, use only characters below U+FFFE and not contain the wrapper tag name.
_DECLARATION = r"""<\?xml \x20++ version=(?:"1\.0"|'1\.0')
    (?: \x20++ encoding=(?:"[A-Za-z][\w.-]*+"|'[A-Za-z][\w.-]*+') )? (?: \x20++ standalone="(?:yes|no)" )? \x20*+ \?>"""
_COMMENTS = (
    r"(?: [\x20\t\r\n]++ | <!-- (?: -?[^-\x00-\x08\x0B\x0C\x0E-\x1F]++ )*+ --> )*+"
)
_DOCTYPE = r'<!DOCTYPE \x20++ [A-Za-z]++ (?: \x20++ SYSTEM \x20++ "[\w./:-]*+" )? >'
_FAST_PATH_PROLOG = rf"(?x) \A \x{{FEFF}}? (?: {_DECLARATION} )? {_COMMENTS} (?: {_DOCTYPE} {_COMMENTS} )? (?= <\w )"
# Only the last bytes are checked for the final tag. If they do not match, the file falls back to the strict parser.
_FAST_PATH_END = r"[\w/]>[ \t\r\n]*+\z"
_FAST_PATH_UNSUPPORTED_CHAR = r"[^\x00-\x{FFFD}]"

# Matches decimal and hexadecimal character references in a range that covers the ASCII letters.
_ENCODED_LETTER = r"&#(?:0*+(?:[6-9]|1[0-2])\d|x0*+[4-7]\p{XDigit});"

_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": ATTRIBUTE_PREFIX,
    "valueTag": "#text",
    "wildcardColName": "#others",
    "columnNameOfCorruptRecord": "#damaged",
}


@dataclass(frozen=True)
class DocumentKind:
    """An XML document type, defined by its root element name and layout."""

    root: str
    layout: Layout

    def only(self, parts: Collection[str]) -> DocumentKind:
        """Return a copy with the layout pruned to the nested elements in ``parts``."""
        unknown_parts = set(parts) - get_part_names(self.layout)
        if unknown_parts:
            raise ValueError(
                f"Unknown parts {sorted(unknown_parts)}; choose from {sorted(get_part_names(self.layout))}."
            )
        return DocumentKind(self.root, prune(self.layout, parts))


def filter_by_keywords(files_df: DataFrame, *words: str) -> DataFrame:
    """Drop files that cannot contain any of ``words`` (ASCII letters only), without parsing them.

    Text search is much faster than parsing, which benefits reports on rare transformation types
    (Palkar et al., "Filter Before You Parse", 2018). Files that encode a letter as a character
    reference or declare entities are always kept to avoid false negatives.
    """
    patterns = (*words, _ENCODED_LETTER, "<!ENTITY")
    return files_df.where(
        " OR ".join(f"xml RLIKE {literal(pattern)}" for pattern in patterns)
    )


def parse(files_df: DataFrame, kind: DocumentKind) -> DataFrame:
    """Add ``status``, ``root_name`` and the layout's columns to each row. Only invalid files keep their ``xml``.

    ``status`` is ``sound`` (valid), ``empty``, ``malformed`` or ``wrong_root``. Bad content never fails the
    job, and DTDs and external entities are never fetched. Invalid files produce no parsed data, not
    even partial results from before the error.

    Enables ``spark.sql.caseSensitive`` on the session so that Spark distinguishes ``NAME`` from ``name``.
    """
    files_df.sparkSession.conf.set("spark.sql.caseSensitive", "true")
    parsed_df = with_columns_once(files_df, document=_fast_parse_sql(kind)).withColumn(
        "xml", expr("if(document IS NULL, xml, NULL)")
    )
    parsed_df = parsed_df.withColumn(
        "document",
        coalesce(
            "document", _parse_strict(kind, parsed_df.schema["document"].dataType)
        ),
    )

    is_valid = f"document.root_name = '{kind.root}'"
    status_sql = rf"""
        CASE WHEN {is_valid} THEN '{STATUS_VALID}' WHEN document IS NOT NULL THEN 'wrong_root'
             WHEN xml RLIKE '[^ \t\r\n]' THEN 'malformed' ELSE 'empty' END"""
    validation_exprs = [
        f"if({is_valid}, NULL, xml) AS xml",
        f"{status_sql} AS status",
        "document.root_name AS root_name",
    ]
    columns_sql = ", ".join([*validation_exprs, *build_projection(kind.layout)])
    row_sql = let(
        ROOT, f"if({is_valid}, document.root, NULL)", f"struct({columns_sql})"
    )
    # Use a generator, as in ``with_columns_once``, so that predicate pushdown cannot duplicate the parsing work.
    return parsed_df.selectExpr("* EXCEPT (xml, document)", f"inline(array({row_sql}))")


def explode_mappings(
    parsed_df: DataFrame, mappings_sql: str, *drop_columns: str
) -> DataFrame:
    """Explode the struct array ``mappings_sql`` into rows with one column per field, and drop ``drop_columns``.

    ``mapping_no`` starts at 1. A file without mappings keeps one row, with a null ``mapping_no``,
    so that it can still supersede an older version or be quarantined.
    """
    exploded_df = parsed_df.selectExpr(
        f"* EXCEPT ({', '.join(drop_columns)})",
        f"posexplode_outer({mappings_sql}) AS (place, mapping)",
    )
    return exploded_df.selectExpr(
        "* EXCEPT (place, mapping)", "place + 1 AS mapping_no", "mapping.*"
    )


def filter_mapping_rows(scanned_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`explode_mappings` to rows with a mapping, and drop the validation columns."""
    return scanned_df.where("mapping_no IS NOT NULL").drop("xml", "status", "root_name")


def root_name_sql(xml: str) -> str:
    """Build SQL that extracts the root element's local name from the start of the text, or '' if not found."""
    return f"regexp_extract({xml}, {literal(_PROLOG)}, 1)"


def _fast_parse_sql(kind: DocumentKind) -> str:
    """Build SQL that returns ``root_name`` and ``root`` for a valid fast-path file, and null otherwise.

    ``from_xml`` ignores the outermost element's name and stops at its end tag. Wrapping the root and any trailing
    content in an extra element makes it possible to detect an unexpected root, a second root and trailing text.
    """
    is_fast_path_eligible = f"""xml RLIKE {literal(_FAST_PATH_PROLOG)} AND NOT contains(xml, '{_WRAPPER_TAG}')
        AND string(substr(binary(xml), -64)) RLIKE {literal(_FAST_PATH_END)}
        AND (length(xml) = octet_length(xml) OR xml NOT RLIKE {literal(_FAST_PATH_UNSUPPORTED_CHAR)})"""
    wrapped_xml_sql = f"regexp_replace(xml, {literal(_FAST_PATH_PROLOG)}, '<{_WRAPPER_TAG}>') || '</{_WRAPPER_TAG}>'"
    validation_fields = (
        "`#text` array<string>, `#others` array<string>, `#damaged` string"
    )
    schema = literal(
        f"`{kind.root}` {build_xml_schema(kind.layout)}, {validation_fields}"
    )
    options = ", ".join(
        literal(item) for option in _PARSER_OPTIONS.items() for item in option
    )

    roots_sql = f"envelope.`{kind.root}`"
    is_valid = f"""array_size({roots_sql}) = 1
        AND envelope.`#damaged` IS NULL AND envelope.`#text` IS NULL AND envelope.`#others` IS NULL"""
    return let(
        "envelope",
        f"from_xml(if({is_fast_path_eligible}, {wrapped_xml_sql}, NULL), {schema}, map({options}))",
        f"if({is_valid}, struct('{kind.root}' AS root_name, {roots_sql}[0] AS root), NULL)",
    )


def _parse_strict(kind: DocumentKind, document_type: DataType) -> Column:
    return_type = document_type.toNullable()
    name_tree = build_name_tree(kind.layout)
    arrow_type = to_arrow_type(return_type)

    def parse_strict_batch(xml_strings: pa.Array) -> pa.Array:
        return parse_documents(xml_strings, name_tree, arrow_type)

    return arrow_udf(parse_strict_batch, return_type)(make_valid_utf8("xml"))
