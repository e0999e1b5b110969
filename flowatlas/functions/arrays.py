"""Expressions for indexing and transforming arrays within a single row.

Names and ids are scoped to a mapping, and each mapping occupies one row. Resolving them through a
per-row index is equivalent to joining on the mapping key, but avoids shuffling ports and links.
"""

from __future__ import annotations

# NUL is illegal in XML, even when escaped, so it cannot appear in a name.
_KEY_SEPARATOR = "chr(0)"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so that it is evaluated only once.

    SQL has no let binding, so this uses the finish function of an ``aggregate`` over an empty array.
    """
    return f"aggregate(array(), {value}, (same, _) -> same, {name} -> {body})"


def iterate(start: str, step: str, until: str, limit: str) -> str:
    """Initialize ``state`` to ``start`` and update it with ``step`` until ``until`` is true, at most ``limit`` times.

    ``aggregate`` cannot exit early and copies its state on every iteration. Steps therefore run in blocks of
    1, 2, 4 and so on, so that once the condition is met each remaining block is skipped in one iteration.
    """
    block_size = "least(shiftleft(1, power), most + 1 - shiftleft(1, power))"
    inner_loop = f"aggregate(array_repeat(0, {block_size}), state, (state, _) -> if({until}, state, {step}))"
    outer_loop = f"aggregate(sequence(0, int(log2(most + 1))), {start}, (state, power) -> if({until}, state, {inner_loop}))"
    return let("most", limit, outer_loop)


def compound_key(*names: str) -> str:
    """Concatenate ``names`` into a compound key. If any part is null, the key is null and matches nothing."""
    return f"({f' || {_KEY_SEPARATOR} || '.join(names)})"


def key_part(key: str, position: int) -> str:
    """Extract the part of a :func:`compound_key` at the 1-based ``position``."""
    return f"split_part({key}, {_KEY_SEPARATOR}, {position})"


def flat_map(items: str, func: str) -> str:
    """Apply the SQL lambda ``func`` to each item and flatten the results, skipping null arrays."""
    return f"flatten(array_compact(transform({items}, {func})))"


def for_each(item: str, where: str = "true", **arrays: str) -> str:
    """Build an array comprehension: evaluate ``item`` for each combination of ``arrays`` that satisfies ``where``.

    Each keyword names its array's loop variable, which later arrays may reference. Null arrays and items are skipped.
    """
    *outer_loops, (name, array) = arrays.items()
    items = f"array_compact(transform({array}, {name} -> if({where}, {item}, NULL)))"
    for name, array in reversed(outer_loops):
        items = flat_map(array, f"{name} -> {items}")
    return items


def pad_empty_with_null(items: str) -> str:
    """Replace an empty or null array with ``array(NULL)``, giving outer join semantics."""
    return let("matched", items, "if(array_size(matched) > 0, matched, array(NULL))")


def distinct_structs(items: str) -> str:
    """Sort and deduplicate an array of structs. Avoids ``array_distinct``, which is quadratic for structs."""
    return let(
        "sorted",
        f"sort_array({items})",
        "filter(sorted, (one, at) -> NOT one <=> get(sorted, at - 1))",
    )


def group_entries(entries: str) -> str:
    """Group structs whose first fields are ``key`` and ``value`` into one struct per key, with sorted ``values``.

    Null keys are dropped: they sort first and equal the out-of-bounds null before them, so they never start a group.
    """
    group_starts = "array_compact(transform(entries, (e, at) -> if(e.key <=> get(entries, at - 1).key, NULL, at)))"
    groups = """transform(starts, (start, n) -> struct(
        entries[start].key AS key,
        transform(sequence(start, coalesce(get(starts, n + 1), size(entries)) - 1),
                  at -> entries[at].value) AS values))"""
    return let("entries", f"sort_array({entries})", let("starts", group_starts, groups))


def group_by(items: str, *key_fields: str, value: str) -> str:
    """Group an array of structs into one struct per ``key``, with its distinct, sorted ``values``.

    Structs with a null in any key field are dropped.
    """
    key = compound_key(*(f"item.{field}" for field in key_fields))
    groups = group_entries(
        f"transform({items}, item -> struct({key} AS key, item.{value} AS value))"
    )
    return f"transform({groups}, g -> struct(g.key AS key, array_distinct(g.values) AS values))"


def index_by(items: str, *key_fields: str, value: str) -> str:
    """Build a hash index over the groups from :func:`group_by`, for use with :func:`lookup`.

    Spark map lookups are linear scans, which would take quadratic time on a mapping with many ports. Keys are
    therefore hashed into buckets, one map each, and the bucket count grows with the square root of the key count.
    """
    buckets = """transform(sequence(0, width - 1),
                        number -> map_from_entries(filter(groups, g -> pmod(hash(g.key), width) = number)))"""
    num_buckets = "1 + int(sqrt(size(groups)) / 4)"
    return let(
        "groups",
        group_by(items, *key_fields, value=value),
        let("width", num_buckets, buckets),
    )


def key_count(index: str) -> str:
    """Count the keys in an index built by :func:`index_by`."""
    return f"aggregate({index}, 0, (total, part) -> total + size(part))"


def lookup(index: str, *names: str) -> str:
    """Look up a key's values in the column or variable ``index``, returning null if the key is missing."""
    key = compound_key(*names)
    return f"{index}[pmod(hash({key}), size({index}))][{key}]"


def lookup_all(index: str, keys: str) -> str:
    """Look up all ``keys`` in ``index`` and concatenate their values."""
    return flat_map(keys, f"wanted -> {lookup(index, 'wanted')}")


def distinct_names(names: str) -> str:
    """Return the distinct non-null strings in an array, in order of first occurrence."""
    return f"array_distinct(array_compact({names}))"


def sort_and_join(strings: str, separator: str = ",") -> str:
    """Sort an array's non-null strings by code point and join them, returning '' if there are none."""
    return f"array_join(sort_array({strings}), '{separator}')"
