"""Count and split LF or CRLF lines, including blank lines and an unterminated last line."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_count(text: Column) -> Column:
    """Return the number of lines, or 0 for an empty string."""
    newline_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    has_unterminated_line = (text != "") & ~text.endswith("\n")
    return newline_count.cast("bigint") + has_unterminated_line.cast("bigint")


def split_lines(text: Column) -> Column:
    """Split the text into an array of lines without line terminators."""
    return F.slice(F.split(text, r"\r?\n"), 1, line_count(text).cast("int"))
