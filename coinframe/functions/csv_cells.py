"""Spark SQL expressions that split and type the cells of comma-separated lines.

Cells follow RFC 4180: a cell is either quoted, where commas are literal and a
doubled quote stands for one quote, or unquoted without commas or quotes. A
line is well formed when it is a comma-separated sequence of such cells.

Each function takes SQL expression text (a column name or a larger
expression) and returns SQL expression text, to be used with ``selectExpr``,
``F.expr`` or ``where``. Building expressions as text costs one call into the
JVM per column instead of one per operator, which keeps plan construction
fast; all evaluation runs in the JVM. The quoted-cell pattern is written as
an unrolled loop with possessive quantifiers, so cells of thousands of
characters never make the regex engine recurse deeply or backtrack.
"""

from __future__ import annotations

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = r'[^,"]*+'
_CELL = rf"(?:{_QUOTED}|{_PLAIN})"

# A whole line made of cells separated by commas.
WELL_FORMED_LINE = rf"\A{_CELL}(?:,{_CELL})*+\z"
# One cell after its leading comma; the line is prefixed with a comma first.
CELL_AFTER_COMMA = rf",({_CELL})"

# Accepted cell forms.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
SPECIAL_DOUBLE_WORDS = ["NaN", "Infinity", "-Infinity"]
TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Marks an export file may carry: a byte-order mark at the start of a line
# and a carriage return at its end.
BYTE_ORDER_MARK = "\ufeff"
CARRIAGE_RETURN = "\r"

CELL_TYPES = ("int", "bigint", "double", "timestamp", "boolean", "string")


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    escaped = (
        text.replace("\\", "\\\\")
        .replace("'", "\\'")
        .replace("\r", "\\r")
        .replace("\n", "\\n")
        .replace("\ufeff", "\\uFEFF")
    )
    return f"'{escaped}'"


def strip_line_marks(line: str) -> str:
    """Remove one leading U+FEFF and one trailing carriage return.

    Plain string functions, no pattern matching: this runs on every line.
    """
    no_bom = f"(CASE WHEN startswith({line}, {sql_string(BYTE_ORDER_MARK)}) THEN substring({line}, 2) ELSE {line} END)"
    return (
        f"(CASE WHEN endswith({no_bom}, {sql_string(CARRIAGE_RETURN)}) "
        f"THEN substring({no_bom}, 1, length({no_bom}) - 1) ELSE {no_bom} END)"
    )


def has_quote(line: str) -> str:
    """True when the line holds a double quote anywhere."""
    return f"(instr({line}, '\"') > 0)"


def is_well_formed(line: str) -> str:
    """True when the line splits into cells with no quote left open.

    A line without any quote is always well formed; only quoted lines pay
    for the full pattern match.
    """
    return f"(NOT {has_quote(line)} OR {line} RLIKE {sql_string(WELL_FORMED_LINE)})"


def unquote(cell: str) -> str:
    """Value of one raw cell: an empty unquoted cell is null; a quoted cell
    loses its outer quotes and has doubled quotes collapsed, so ``""`` is an
    empty string."""
    return (
        f"(CASE WHEN {cell} = '' THEN CAST(NULL AS STRING) "
        f"WHEN startswith({cell}, '\"') THEN replace(substring({cell}, 2, length({cell}) - 2), '\"\"', '\"') "
        f"ELSE {cell} END)"
    )


def split_cells(line: str) -> str:
    """Array of cell values of a well-formed line (see ``unquote``)."""
    raw = f"regexp_extract_all(concat(',', {line}), {sql_string(CELL_AFTER_COMMA)}, 1)"
    return f"transform({raw}, c -> {unquote('c')})"


def line_cells(line: str) -> str:
    """Raw cells of a line for binding, or null when a quote is left open.

    A line without quotes is a plain split on commas; a quoted line is cut
    by the cell pattern and keeps its quotes until ``bound_cell`` takes a
    cell out. No lambda is involved, so the expression stays in Spark's
    generated code.
    """
    return (
        f"(CASE WHEN NOT {has_quote(line)} THEN split({line}, ',', -1) "
        f"WHEN {line} RLIKE {sql_string(WELL_FORMED_LINE)} "
        f"THEN regexp_extract_all(concat(',', {line}), {sql_string(CELL_AFTER_COMMA)}, 1) END)"
    )


def cell_value(raw: str) -> str:
    """Value of a raw cell taken from ``line_cells`` (see ``unquote``).

    Only cells of quoted lines can start with a quote, so no per-line test
    is needed, which keeps the generated code small.
    """
    return (
        f"(CASE WHEN startswith({raw}, '\"') THEN replace(substring({raw}, 2, length({raw}) - 2), '\"\"', '\"') "
        f"ELSE nullif({raw}, '') END)"
    )


def bound_cell(cells: str, position: str) -> str:
    """Value at a 0-based ``position`` of ``line_cells``; null when the
    position is missing (-1) or the cell is empty."""
    return cell_value(f"get({cells}, {position})")


def has_text(cell: str) -> str:
    """True for a cell that holds a value; empty cells count as absent."""
    return f"({cell} IS NOT NULL AND {cell} != '')"


def parse_long(cell: str) -> str:
    """bigint from an optionally signed integer; null when it is not one."""
    return f"(CASE WHEN {cell} RLIKE {sql_string(INTEGER_TEXT)} THEN try_cast({cell} AS BIGINT) END)"


def parse_int(cell: str) -> str:
    """int from an optionally signed integer within 32 bits; else null."""
    return f"(CASE WHEN {cell} RLIKE {sql_string(INTEGER_TEXT)} THEN try_cast({cell} AS INT) END)"


def parse_double(cell: str, special_words: bool = False) -> str:
    """double from a decimal number with optional sign, fraction and exponent.

    With ``special_words`` the words NaN, Infinity and -Infinity are accepted
    as well. Anything else is null.
    """
    accepted = f"{cell} RLIKE {sql_string(DECIMAL_TEXT)}"
    if special_words:
        words = ", ".join(sql_string(w) for w in SPECIAL_DOUBLE_WORDS)
        accepted = f"({accepted} OR {cell} IN ({words}))"
    # A decimal number always converts (overflow gives infinity), so the
    # plain cast is safe; the special words are Spark's own spellings.
    return f"(CASE WHEN {accepted} THEN CAST({cell} AS DOUBLE) END)"


def parse_timestamp(cell: str) -> str:
    """timestamp_ntz from 'YYYY-MM-DD HH:MM:SS' (space or T); null when the
    text has another shape or names no real calendar time."""
    return f"(CASE WHEN {cell} RLIKE {sql_string(TIMESTAMP_TEXT)} THEN try_cast({cell} AS TIMESTAMP_NTZ) END)"


def parse_boolean(cell: str) -> str:
    """true or false in any letter case; anything else is null."""
    return f"(CASE lower({cell}) WHEN 'true' THEN true WHEN 'false' THEN false END)"


def parse_as(cell: str, type_name: str, special_words: bool = False) -> str:
    """Typed value of a cell for one of the names in ``CELL_TYPES``.

    ``special_words`` lets doubles take NaN, Infinity and -Infinity.
    """
    if type_name == "int":
        return parse_int(cell)
    if type_name == "bigint":
        return parse_long(cell)
    if type_name == "double":
        return parse_double(cell, special_words)
    if type_name == "timestamp":
        return parse_timestamp(cell)
    if type_name == "boolean":
        return parse_boolean(cell)
    if type_name == "string":
        return cell
    raise ValueError(f"unknown cell type {type_name!r}")


def narrowest_type(cell: str) -> str:
    """The narrowest type name a non-empty cell supports, in one pass.

    int for integers within 32 bits, bigint within 64 bits, double for other
    decimal numbers (larger integers included) and the words NaN, Infinity
    and -Infinity, then timestamp, boolean, else string. Types widen along
    int, bigint, double; the others only hold their own cells.
    """
    words = ", ".join(sql_string(w) for w in SPECIAL_DOUBLE_WORDS)
    return (
        f"(CASE WHEN {cell} RLIKE {sql_string(INTEGER_TEXT)} THEN "
        f"(CASE WHEN try_cast({cell} AS INT) IS NOT NULL THEN 'int' "
        f"WHEN try_cast({cell} AS BIGINT) IS NOT NULL THEN 'bigint' ELSE 'double' END) "
        f"WHEN {cell} RLIKE {sql_string(DECIMAL_TEXT)} OR {cell} IN ({words}) THEN 'double' "
        f"WHEN {parse_timestamp(cell)} IS NOT NULL THEN 'timestamp' "
        f"WHEN lower({cell}) IN ('true', 'false') THEN 'boolean' "
        f"ELSE 'string' END)"
    )
