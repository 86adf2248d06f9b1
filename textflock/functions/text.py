"""Text cleaning and message-text expressions.

Lines are split at ``\\n``; a trailing ``\\r`` stays part of its line, so
texts with Windows line ends are handled by the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Limits used by the published pipeline: characters kept before publishing
# and characters fed to the encoder.
PUBLISH_CHARS = 140
EMBED_CHARS = 500


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_group(col) -> Column:
    """Group names compared trimmed of spaces and lower-cased."""
    return F.lower(F.trim(_c(col)))


def strip_headers(col) -> Column:
    """Drop everything through the first blank line (empty or only ``\\r``).

    Text without a blank line is returned unchanged.  Built from ``instr``
    and ``substr`` rather than a regular expression so that very long posts
    cost one linear scan.
    """
    t = _c(col)
    a = F.instr(t, "\n\n")        # a blank line "" starts at a + 1
    b = F.instr(t, "\n\r\n")      # a blank line "\r" starts at b + 1
    first = (F.when((a > 0) & ((b == 0) | (a < b)), a + 2)
             .when(b > 0, b + 3))
    return (F.when(t.startswith("\n"), F.substr(t, F.lit(2)))
            .when(t.startswith("\r\n"), F.substr(t, F.lit(3)))
            .when((t == "") | (t == "\r"), F.lit(""))
            .when(first.isNotNull(), F.substr(t, first))
            .when(t.endswith("\n") | t.endswith("\n\r"), F.lit(""))
            .otherwise(t))


# A signature separator: two or more dashes, then only spaces and at most
# one final carriage return.
_LAST_SEPARATOR = r"(?s)\A(.*)\n-{2,} *\r?(?:\n.*)?\z"
_FIRST_LINE_SEPARATOR = r"(?s)\A-{2,} *\r?(?:\n.*)?\z"


def strip_footers(col) -> Column:
    """Drop the last separator line, the newline before it and the rest."""
    t = _c(col)
    return (F.when(t.rlike(_LAST_SEPARATOR), F.regexp_replace(t, _LAST_SEPARATOR, "$1"))
            .when(t.rlike(_FIRST_LINE_SEPARATOR), F.lit(""))
            .otherwise(t))


def strip_quotes(col) -> Column:
    """Drop lines starting with ``>`` and reply attribution lines.

    An attribution line ends with ``writes:`` or ``wrote:`` once trailing
    spaces and carriage returns are removed (case-sensitive).
    """
    lines = F.split(_c(col), "\n", -1)

    def keep(line: Column) -> Column:
        tail = F.regexp_replace(line, r"[ \r]+\z", "")
        return ~(line.startswith(">") | tail.endswith("writes:") | tail.endswith("wrote:"))

    return F.array_join(F.filter(lines, keep), "\n")


def clean_text(col) -> Column:
    """Headers, then footers, then quotes."""
    return strip_quotes(strip_footers(strip_headers(col)))


def truncate(col, n: int) -> Column:
    """First ``n`` characters, counted as Unicode code points."""
    return F.substring(_c(col), 1, n)


def flatten_newlines(col) -> Column:
    """Each ``\\n`` becomes one space; ``\\r`` and edges are kept."""
    return F.replace(_c(col), F.lit("\n"), F.lit(" "))


def code_points(col) -> Column:
    return F.char_length(_c(col))


def stable_uuid(namespace: str, *parts) -> Column:
    """A UUID-shaped id (8-4-4-4-12 hex) from the MD5 of a namespace and key.

    Equal keys give equal ids on every rerun; different keys give different
    ids, whatever their text, so equal texts still get distinct ids.
    """
    h = F.md5(F.concat_ws("\u001f", F.lit(namespace), *[_c(p).cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
