"""Column expressions that split a raw news message into headers and body.

This rule is separate from ``strip_headers``: a header line here must start
the line, may use any case, needs a space after the colon and allows no dot
in its name. It does not stop at the first blank line, so a body line such
as ``note: x`` counts as a header too. Lines are split on ``\\n`` only, so a
``\\r`` stays inside the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A header line: a name of A-Z a-z 0-9 _ - characters, then ": ".
HEADER_LINE_PATTERN = r"^[-A-Za-z0-9_]+: "

# White space trimmed from header values and bodies: ASCII and Unicode
# white space plus the four information separators \x1c-\x1f. A run is only tried from
# its start, so a long one inside the text costs no more than its length.
_TRIM_PATTERN = r"(?U)\A[\s\x1C-\x1F]++|(?<![\s\x1C-\x1F])[\s\x1C-\x1F]++\z"

_ENTRY = "struct<name:string,pos:int,value:string>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(text: Column | str) -> Column:
    """Trim white space of every kind (not only spaces) at both ends."""
    return F.regexp_replace(_col(text), _TRIM_PATTERN, "")


def message_lines(text: Column | str) -> Column:
    """The text split on ``\\n`` only; empty text gives one empty line."""
    return F.split(F.coalesce(_col(text), F.lit("")), "\n", -1)


def header_lines(text: Column | str) -> Column:
    """The lines that look like ``Name: value`` headers, wherever they occur, in order."""
    return F.filter(message_lines(text), lambda line: line.rlike(HEADER_LINE_PATTERN))


def header_entries(lines: Column | str) -> Column:
    """Each header line's name, position and trimmed value, sorted by name and position."""
    entries = F.transform(
        _col(lines),
        lambda line, i: F.struct(
            F.substring_index(line, ":", 1).alias("name"),
            i.alias("pos"),
            trim_whitespace(_after_colon(line)).alias("value"),
        ),
    )
    return F.array_sort(entries)


def header_map(entries: Column | str) -> Column:
    """``map<string,string>`` of header name to trimmed value; the last repeat of a name wins.

    ``entries`` is a column of ``header_entries``, made in a projection of its own: each entry is
    compared with the next, so an expression in its place would be evaluated once per entry.
    """
    s = _col(entries)
    last = F.filter(
        s,
        lambda e, k: F.coalesce(F.get(s, k + 1).getField("name") != e.getField("name"), F.lit(True)),
    )
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e.getField("name"), e.getField("value"))))


def _after_colon(line: Column) -> Column:
    return F.substring(line, F.instr(line, ":") + 1, 2147483647)


def message_body(text: Column | str) -> Column:
    """The non-header lines in order, joined with ``\\n``, white space trimmed at both ends."""
    body_lines = F.filter(message_lines(text), lambda line: ~line.rlike(HEADER_LINE_PATTERN))
    return trim_whitespace(F.array_join(body_lines, "\n"))


def message_record(headers: Column | str, body: Column | str) -> Column:
    """One flat JSON object: the headers plus ``body``, which replaces any header named ``body``."""
    kept = F.map_filter(_col(headers), lambda k, v: k != F.lit("body"))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("body"), _col(body))))


_STORED_BODY_HEADER, _STORED_FILE = "header.body", "file.name"


def stored_record(file_name: Column | str, headers: Column | str, body: Column | str) -> Column:
    """The flat JSON object as it is stored: that of ``message_record`` and its file's name.

    The added members have a dot in their names, which no header has: ``file.name``, and
    ``header.body`` for a header named ``body``.
    """
    named = F.transform_keys(
        _col(headers), lambda k, v: F.when(k == "body", F.lit(_STORED_BODY_HEADER)).otherwise(k)
    )
    return F.to_json(
        F.map_concat(named, F.create_map(F.lit("body"), _col(body), F.lit(_STORED_FILE), _col(file_name)))
    )


def stored_members(record: Column | str) -> Column:
    """All members of a stored record as ``map<string,string>``."""
    return F.from_json(_col(record), "map<string,string>")


def stored_parts(members: Column | str) -> list[Column]:
    """``file_name, headers, body`` from the members of a stored record."""
    m = _col(members)
    headers = F.map_filter(m, lambda k, v: ~k.isin("body", _STORED_FILE))
    headers = F.transform_keys(headers, lambda k, v: F.when(k == _STORED_BODY_HEADER, F.lit("body")).otherwise(k))
    return [m[_STORED_FILE].alias("file_name"), headers.alias("headers"), m["body"].alias("body")]


def group_name(path: Column | str) -> Column:
    """The folder holding a file: the path's second-to-last segment."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(-2))


def file_name(path: Column | str) -> Column:
    """The file's own name: the path's last segment."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(-1))
