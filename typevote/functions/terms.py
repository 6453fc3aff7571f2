"""Column expressions for RDF terms in N-Triples lines.

All of them are built-in Spark expressions (regular expressions and JSON
parsing run in the JVM), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as N-Triples lines use it: space, tab, \n, \x0B, \f, \r (Java's \s).
_WS = r"[ \t\n\x0B\f\r]"
_IRI = r'<[^<>" \t\n\x0B\f\r]*+>'

# A line of exactly three IRIs and a final dot; the brackets hold no others.
TRIPLE_PATTERN = rf"^{_WS}*+{_IRI}{_WS}*+{_IRI}{_WS}*+{_IRI}{_WS}*+\.{_WS}*$"

# Four or more IRI terms before the final dot (a quad with a graph term).
EXTRA_TERM_PATTERN = rf'^{_WS}*(<[^<>"\s]*>{_WS}*){{4,}}\.{_WS}*$'

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"


def is_triple(line: Column) -> Column:
    return line.rlike(TRIPLE_PATTERN)


def triple_term(line: Column, index: int) -> Column:
    """The text inside the ``index``-th (1-based) pair of angle brackets of a line that :func:`is_triple`.

    Such a line has no other brackets, so it is cut at them instead of being matched again for each term.
    """
    return F.substring_index(F.substring_index(line, ">", index), "<", -1)


# A \uXXXX escape whose code unit is a surrogate: high (D800-DBFF) or low (DC00-DFFF).
_HIGH = r"\\u[dD][89abAB][0-9a-fA-F]{2}"
_LOW = r"\\u[dD][c-fC-F][0-9a-fA-F]{2}"


def has_escape(value: Column) -> Column:
    r"""True when the value holds at least one ``\uXXXX`` escape."""
    return value.rlike(r"\\u[0-9A-Fa-f]{4}")


def decode_escapes(value: Column) -> Column:
    r"""Replace each ``\uXXXX`` by its UTF-16 code unit; pairs of surrogates join.

    Other backslashes, eight-digit ``\U`` escapes and lone surrogate escapes are
    left as written: their backslashes are doubled so the JSON string parser
    reads them literally. Values that still fail to parse come back unchanged.
    """
    kept = F.regexp_replace(value, r"\\(?!u[0-9A-Fa-f]{4})", r"\\\\")
    kept = F.regexp_replace(kept, rf"\\({_HIGH[2:]})(?!{_LOW})", r"\\\\$1")
    kept = F.regexp_replace(kept, rf"(?<!{_HIGH})\\({_LOW[2:]})", r"\\\\$1")
    kept = F.regexp_replace(kept, '"', r'\\"')
    wrapped = F.concat(F.lit('["'), kept, F.lit('"]'))
    parsed = F.from_json(wrapped, "array<string>", {"allowUnquotedControlChars": "true"})
    return F.when(has_escape(value), F.coalesce(parsed.getItem(0), value)).otherwise(value)


def escape_for_ntriples(value: Column) -> Column:
    """Write ``<``, ``>``, ``"`` and space as ``\\u003C``, ``\\u003E``, ``\\u0022``, ``\\u0020``."""
    out = value
    for char, code in (("<", "\\u003C"), (">", "\\u003E"), ('"', "\\u0022"), (" ", "\\u0020")):
        out = F.replace(out, F.lit(char), F.lit(code))
    return out


def type_triple_line(resource: Column, type_: Column) -> Column:
    """``<resource> <rdf:type> <type> .`` with both IRIs escaped for N-Triples."""
    return F.concat(F.lit("<"), escape_for_ntriples(resource), F.lit(f"> <{RDF_TYPE}> <"),
                    escape_for_ntriples(type_), F.lit("> ."))


def iri_host(value: Column) -> Column:
    """Text between the first ``://`` and the next ``/``; '' without ``://``."""
    return F.regexp_extract(value, r"^.*?://([^/]*)", 1)
