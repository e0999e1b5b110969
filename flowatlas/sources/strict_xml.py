"""Strict XML parsing with Expat, which has no size or depth limits and is the source of truth for well-formedness.

Internal entities are expanded. External resources are never fetched, so a file that requires an external entity
is treated as malformed, as is one that exceeds the 100x entity expansion limit.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from xml.parsers import expat

import pyarrow as pa

from flowatlas.sources.layout import ATTRIBUTE_PREFIX

_DECLARATION = re.compile(r"\N{BYTE ORDER MARK}?(<\?xml\s[^>]*>)?")
# Without this, the parser would assume undefined entities come from an unread DTD and silently drop them.
_STANDALONE = '<?xml version="1.0" standalone="yes"?>'

# XML 1.1 adds line endings and control character references. The latter are swapped for placeholders during parsing.
_VERSION_1_1 = re.compile(r"""version\s*=\s*["']1\.1["']""")
_LINE_END_1_1 = re.compile("\r?\x85|\u2028")
_CONTROL_CODE = re.compile(
    r"&#(?:x0*([1-9a-fA-F]|1[0-9a-fA-F])|0*([1-9]|[12][0-9]|3[01]));"
)
_PLACEHOLDER_CODEPOINT_BASE = 0xFDD0
_PLACEHOLDER_TO_CONTROL_CODE = {
    _PLACEHOLDER_CODEPOINT_BASE + code: code for code in range(1, 32)
}


def walk_xml(
    xml: str,
    on_start: Callable[[str, dict[str, str]], None],
    on_end: Callable[[], None],
) -> bool:
    """Call ``on_start`` with each element's name and attributes, and ``on_end`` at its end tag.

    Namespace prefixes are stripped. Returns whether the XML is well-formed; callbacks stop at the first error.
    """
    declaration = _DECLARATION.match(xml)
    body = xml[declaration.end() :]
    is_xml_1_1 = _VERSION_1_1.search(declaration[0])
    if is_xml_1_1:
        body = _LINE_END_1_1.sub("\n", body)
        body = _CONTROL_CODE.sub(
            lambda match: f"&#{_PLACEHOLDER_CODEPOINT_BASE + (int(match[1], 16) if match[1] else int(match[2]))};",
            body,
        )

    def handle_start_element(name: str, attributes: dict[str, str]) -> None:
        if "xmlns" in attributes or ":" in "".join(attributes):
            non_xmlns_keys = (
                key for key in attributes if key.partition(":")[0] != "xmlns"
            )
            attributes = {
                key.rpartition(":")[2]: attributes[key] for key in non_xmlns_keys
            }
        if is_xml_1_1:
            attributes = {
                key: value.translate(_PLACEHOLDER_TO_CONTROL_CODE)
                for key, value in attributes.items()
            }
        on_start(name.rpartition(":")[2], attributes)

    parser = expat.ParserCreate()
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda _: on_end()
    parser.ExternalEntityRefHandler = lambda *_: False
    try:
        expat.ParserCreate().Parse(f"{declaration[0]}<root/>", True)
        parser.Parse(_STANDALONE + body, True)
    except expat.ExpatError:
        return False
    return True


def parse_documents(
    xml_strings: pa.Array, names: dict, return_type: pa.StructType
) -> pa.Array:
    """Parse each XML string into ``root_name`` and ``root``, matching the output of Spark's parser.

    ``names`` is the tree of elements and attributes to read. Empty or malformed input yields null.
    """
    return pa.array(
        [
            _parse_document(xml, names) if xml else None
            for xml in xml_strings.to_pylist()
        ],
        return_type,
    )


def _parse_document(xml: str, names: dict) -> dict | None:
    document, ancestors = {}, []

    def on_start(name: str, attributes: dict[str, str]) -> None:
        element = {ATTRIBUTE_PREFIX + key: value for key, value in attributes.items()}
        name_subtree = ancestors[-1][1].get(name) if ancestors else names
        if not ancestors:
            document.update(root_name=name, root=element)
        elif name_subtree:
            ancestors[-1][0].setdefault(name, []).append(element)
        ancestors.append((element, name_subtree or {}))

    return document if walk_xml(xml, on_start, ancestors.pop) else None
