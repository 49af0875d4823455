"""Text statistics used by the quality rules, computed as a single column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from innflow.functions.columns import record
from innflow.llm.expressions import let
from innflow.llm.words import WORD_PATTERN, split_words

REPEAT_WINDOW = 8

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_ALPHA_WORD_PATTERN = r"[^\p{L}\s](?<!\S\S)[^\p{L}\s]*+(?!\S)"
_SENTENCE_TERMINATORS = """.!?:;"')]»”…。！？।؟"""


def _has_duplicate_window_hash(word_hashes: Column) -> Column:
    """Check whether two word windows share a hash. Each pass doubles the window width."""

    def double_window(hashes: Column, width: Column) -> Column:
        shifted = F.slice(hashes, width + 1, F.size(hashes))
        return F.zip_with(hashes, shifted, lambda left, right: F.xxhash64(left, right))

    widths = F.lit([1 << power for power in range(REPEAT_WINDOW.bit_length() - 1)])
    return F.size(
        F.array_distinct(F.aggregate(widths, word_hashes, double_window))
    ) < F.size(word_hashes)


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by a window that occurs more than once in the text."""

    def get_window_text(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["text"].isin(
                *(F.get(sorted_windows, index + offset)["text"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    windows = F.transform(
        starts, lambda start: record(text=get_window_text(start), start=start)
    )
    total = let(let(F.sort_array(windows), find_duplicate_starts), count_covered_words)
    return F.when(
        (F.size(words) > REPEAT_WINDOW) & _has_duplicate_window_hash(hashes), total
    ).otherwise(0)


def _ends_with_terminator(line: Column) -> Column:
    return F.lit(_SENTENCE_TERMINATORS).contains(
        F.right(F.btrim(line, F.lit(" \t\v\f\r")), F.lit(1))
    )


def compute_text_signals(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Line counts exclude blank lines."""

    def compute_counts(words: Column, hashes: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, hashes),
            "n_distinct_words": F.size(F.array_distinct(hashes)),
            "n_letterless_words": F.regexp_count(text, F.lit(_NON_ALPHA_WORD_PATTERN)),
            "n_stutters": F.size(
                F.filter(words, lambda word, index: word == F.get(words, index - 1))
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
            "n_exclamations": F.regexp_count(text, F.lit("!")),
            "n_lines": F.size(lines),
            "n_ended_lines": F.size(F.filter(lines, _ends_with_terminator)),
        }
        return record(**{name: count.cast("bigint") for name, count in counts.items()})

    def compute_from_words(words: Column) -> Column:
        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        non_blank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return let(
            word_hashes,
            lambda hashes: let(
                non_blank_lines, lambda lines: compute_counts(words, hashes, lines)
            ),
        )

    return let(split_words(text), compute_from_words)
