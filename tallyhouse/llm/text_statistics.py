"""Counts and ratios for text quality filtering, computed as Spark expressions over whole texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "distinct_word_share": ("n_distinct", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "letter_share": ("word_chars - n_others", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_SIZE = 5


def compute_text_statistics(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's id, the ``RATIOS`` and the counts below. A null text yields all zeros.

    ``n_words``         words, defined as runs of characters other than ASCII whitespace
    ``word_chars``      code points in those words
    ``n_symbols``       occurrences of the characters ``#*$%&|<>``
    ``n_dup_lines``     non-blank lines that duplicate an earlier line
    ``n_repeat_words``  words covered by a 5-gram that occurs more than once
    """
    text = coalesce(documents[text_column].cast("string"), lit(""))
    words = col("words")
    lines = col("lines")
    non_lowercase = col("unusual")
    tokenized_df = documents.select(
        documents[id_column].alias("id"),
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        # Strip lowercase letters and whitespace so the character counts below scan a short string.
        regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", "").alias("unusual"),
    )

    def count_chars(pattern: str) -> Column:
        return length(non_lowercase) - length(
            regexp_replace(non_lowercase, f"{pattern}+", "")
        )

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_chars(_SYMBOL_PATTERN),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(col("repeated")),
    }
    intermediate_counts = {
        "n_lines": size(lines),
        "n_distinct": size(array_distinct("hashes")),
        "n_others": count_chars(r"[^\p{L}\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars(r"\p{Nd}"),
    }
    counts_df = (
        tokenized_df.withColumn("hashes", transform(words, lambda word: xxhash64(word)))
        .withColumn("windows", _window_hashes(col("hashes")))
        .withColumn("ordered", _sort_if_has_duplicates(col("windows")))
        .withColumn("repeated", _duplicate_window_starts(col("ordered")))
        .select(
            "id",
            *(
                c.cast("long").alias(name)
                for name, c in (counts | intermediate_counts).items()
            ),
        )
    )
    ratios = (
        (expr(numerator) / greatest(denominator, lit(1))).alias(name)
        for name, (numerator, denominator) in RATIOS.items()
    )
    return counts_df.select(col("id").alias(id_column), *counts, *ratios)


def _window_hashes(hashes: Column) -> Column:
    first_hashes = F.slice(
        hashes, 1, greatest(size(hashes) - (_WINDOW_SIZE - 1), lit(0))
    )
    return transform(
        first_hashes,
        lambda first_hash, start: xxhash64(
            first_hash,
            *(get(hashes, start + offset) for offset in range(1, _WINDOW_SIZE)),
        ),
    )


def _sort_if_has_duplicates(windows: Column) -> Column:
    """Return (window, start) structs, sorted so that duplicate windows are adjacent.

    Most texts have no duplicates; they skip the sort and yield an empty array.
    """
    indexed_windows = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(has_duplicates, sort_array(indexed_windows)).otherwise(array())


def _duplicate_window_starts(sorted_windows: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        neighbours = (
            get(sorted_windows, index + offset)["window"] for offset in (-1, 1)
        )
        return entry["window"].isin(*neighbours)

    return sort_array(F.filter(sorted_windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(_WINDOW_SIZE)),
    )
    return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)
