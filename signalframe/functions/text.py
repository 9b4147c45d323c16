"""Column expressions that read recording text.

A recording is one text: line 1 holds the age after an 8-character prefix
(``# Age = 47``), lines 2 and 3 are header lines, and every later line is one
sample of comma-separated numbers. All rules here are plain Spark SQL
expressions, so they stay inside whole-stage code generation and run where the
data lives; nothing is evaluated row by row in Python.

Normalization of a text, in order: drop one leading byte-order mark, split at
LF, drop one CR ending each line, drop trailing empty lines. An empty text has
no lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Number of header lines before the first sample line.
HEADER_LINES = 3
#: Characters before the age on line 1 (``# Age = ``).
AGE_PREFIX_LEN = 8
#: Channels kept per sample.
N_CHANNELS = 24
#: The youngest age; ``label = age - AGE_OFFSET`` is a class index.
AGE_OFFSET = 11.0
#: Sample lines read per file by the full-size jobs and by the small trials.
FILE_CAP = 100_000
TRIAL_FILE_CAP = 2_000

BOM = "\ufeff"

# A decimal number: optional sign, digits with an optional fraction, or a bare
# fraction. No exponent, no NaN or infinity. Possessive repeats (a ``+`` after
# the count) never go back, which saves time, and take no stack space.
NUMBER = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)"
# A whole field: a number with spaces around it.
FIELD = rf" *+{NUMBER} *+"
# A valid sample line (trailing commas already removed): at least 24 fields.
VALID_LINE = rf"^{FIELD}(?:,{FIELD}){{{N_CHANNELS - 1},}}+\z"
# The trailing empty lines of a text, or the whole text when every line is
# empty. ``\z`` is the absolute end; Java's ``$`` also matches before a final
# line terminator.
TRAILING_EMPTY_LINES = r"^\r?(?:\n\r?)*+\z|(?:\n\r?)++\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_text(content: Column | str) -> Column:
    """Text with the byte-order mark, trailing empty lines and final CR removed.

    Only the line ends that close the text are matched against patterns, as a
    pattern would try every character of a long recording.
    """
    c = _col(content)
    t = F.when(F.startswith(c, F.lit(BOM)), F.substring(c, 2, (1 << 31) - 1)).otherwise(c)
    body = F.rtrim(t, F.lit("\r\n"))
    end = F.regexp_replace(F.substring(t, F.length(body) + 1, F.lit((1 << 31) - 1)), TRAILING_EMPTY_LINES, "")
    return F.concat(body, F.regexp_replace(end, r"\r\z", ""))


def text_lines(content: Column | str) -> Column:
    """``array<string>`` of the normalized lines of a recording text."""
    t = normalized_text(content)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(F.replace(t, F.lit("\r\n"), F.lit("\n")), "\n"))


def parse_decimal(text: Column) -> Column:
    """A trimmed decimal number as double, else null."""
    s = F.trim(text)
    return F.when(s.rlike("^" + NUMBER + r"\z"), s.cast("double"))


def header_age(lines: Column | str, prefix_len: int = AGE_PREFIX_LEN) -> Column:
    """Age from line 1 after ``prefix_len`` characters; null if absent or not a number."""
    first = F.try_element_at(_col(lines), F.lit(1))
    return parse_decimal(F.substring(first, prefix_len + 1, 1 << 30))


def age_from_line(line: Column | str, prefix_len: int = AGE_PREFIX_LEN) -> Column:
    """Age from a single header line (a live feed's seq-0 packet)."""
    c = F.regexp_replace(F.regexp_replace(_col(line), "^" + BOM, ""), r"\r\z", "")
    return parse_decimal(F.substring(c, prefix_len + 1, 1 << 30))


def sample_lines(lines: Column | str, max_lines: int | None = FILE_CAP) -> Column:
    """The sample lines (line 4 on), at most ``max_lines`` of them."""
    length = (1 << 31) - 1 if max_lines is None else max_lines
    return F.slice(_col(lines), HEADER_LINES + 1, length)


def strip_trailing_commas(line: Column | str) -> Column:
    return F.rtrim(_col(line), F.lit(","))


def line_is_valid(line: Column | str) -> Column:
    """True when a sample line has at least 24 fields, all decimal numbers."""
    return F.coalesce(strip_trailing_commas(line).rlike(VALID_LINE), F.lit(False))


def _fields(line: Column | str) -> Column:
    return F.split(strip_trailing_commas(line), ",")


def line_values(line: Column | str) -> Column:
    """All fields of a valid sample line as ``array<double>``."""
    return _fields(line).try_cast("array<double>")


def line_channels(line: Column | str, n: int = N_CHANNELS) -> Column:
    """The first ``n`` values of a valid sample line."""
    return F.slice(_fields(line), 1, n).try_cast("array<double>")


def reject_reason(line: Column | str) -> Column:
    """Why a sample line is rejected, or null when it is valid."""
    c = _col(line)
    n_fields = F.size(_fields(c))
    return (
        F.when(line_is_valid(c), F.lit(None).cast("string"))
        .when(c.isNull() | (F.trim(c) == ""), F.lit("blank_line"))
        .when(n_fields < N_CHANNELS, F.lit("short_row"))
        .otherwise(F.lit("bad_value"))
    )


def subject_of(path: Column | str) -> Column:
    """Subject number: the digits between ``S`` and ``_`` of the file name."""
    name = F.regexp_extract(_col(path), r"([^/]*)\z", 1)
    return F.regexp_extract(name, r"^S([0-9]+)_", 1)


def recording_name(path: Column | str) -> Column:
    """File name of a path without folder and ``.csv``."""
    name = F.regexp_extract(_col(path), r"([^/]*)\z", 1)
    return F.regexp_replace(name, r"\.csv\z", "")


def utf8_length(c: Column | str) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(_col(c)).cast("bigint")


def uniform_hash(seed: int, *cols: Column | str) -> Column:
    """A repeatable draw in [0, 1) from the given columns and a seed.

    It depends only on the values, never on partitioning or task order, so a
    lost task recomputes exactly the same draw.
    """
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    return (F.shiftright(h, 11).cast("double") + F.lit(float(1 << 52))) / F.lit(float(1 << 53))
