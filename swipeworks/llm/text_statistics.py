"""Per-document word, character and repetition counts using built-in Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from swipeworks.llm.columns import WORD_PATTERN, text_or_empty
from swipeworks.operators.skew import unique_column_name

WINDOW_WORDS = 8


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace `text` with the columns below, overwriting any that exist. Null is treated as empty.

    - `n_words`, `n_distinct_words` and `word_chars` (total code points in words)
    - `n_symbols` (any of `#*$%&|<>`), `n_capitals` and `n_non_letters` (excluding whitespace)
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line
    - `n_repeat_words`: words covered by a repeated 8-gram, including its first occurrence
    """
    text = text_or_empty()
    words_col = unique_column_name("words", df)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words_col),
        "n_distinct_words": size(array_distinct(words_col)),
        "word_chars": length(concat_ws("", words_col)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        "n_dup_lines": _evaluate_once(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(col(words_col)),
    }
    tokenized_df = df.withColumn(
        words_col, regexp_extract_all(text, lit(WORD_PATTERN), 0)
    )
    stats_df = tokenized_df.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return stats_df.drop(words_col, "text")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda in `func` reads it per element."""
    return transform(array(value), lambda evaluated: func(evaluated))[0]


def _count_duplicates(elements: Column) -> Column:
    return size(elements) - size(array_distinct(elements))


def _count_repeated_words(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)

    def hash_windows(word_hashes: Column) -> Column:
        return transform(
            starts, lambda start: xxhash64(F.slice(word_hashes, start, WINDOW_WORDS))
        )

    def build_window_entry(start: Column) -> Column:
        window = concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
        return struct(window.alias("window"), start.alias("start"))

    # If all hashes are distinct, no window repeats, so most texts can skip the sort.
    window_hashes = _evaluate_once(
        transform(words, lambda word: xxhash64(word)), hash_windows
    )
    repeat_starts = _evaluate_once(
        sort_array(transform(starts, build_window_entry)), _find_repeat_starts
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(_evaluate_once(window_hashes, _count_duplicates) == 0, 0)
        .otherwise(_evaluate_once(repeat_starts, _count_covered_words))
    )


def _find_repeat_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_window, next_window = (
            get(ordered, index + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == prev_window) | (entry["window"] == next_window)

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return least(lit(WINDOW_WORDS), start - get(starts, index - 1))

    return aggregate(
        transform(starts, count_newly_covered), lit(0), lambda acc, count: acc + count
    )
