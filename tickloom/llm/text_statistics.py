"""Document-level text statistics, computed with native column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.expressions import let

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 8


def compute_text_statistics(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` and these counts for `text`, split into words on ASCII whitespace (null has no words).

    - `n_words` and `word_chars`: the number of words and their total length in code points
    - `n_symbols`: characters in `#*$%&|<>`
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a repeated 8-gram, including its first occurrence
    - `n_stutters`: words equal to the previous word
    - `n_letters` and `n_capitals`: all letters and uppercase letters
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    normalized_text = text
    for whitespace in "\t\n\x0b\x0c\r":
        normalized_text = F.replace(normalized_text, F.lit(whitespace), F.lit(" "))
    tokenized = documents.select(
        *passthrough_cols,
        F.array_remove(F.split(normalized_text, " "), "").alias("_words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ).alias("_lines"),
        # Strip non-capital letters and whitespace in one pass, leaving few characters to count by class.
        F.regexp_replace(
            text, r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]++", ""
        ).alias("_marked"),
    )
    words = F.col("_words")
    remaining_chars = F.col("_marked")
    word_chars = F.length(F.concat_ws("", words))
    non_letter_count = F.length(F.regexp_replace(remaining_chars, r"\p{L}++", ""))
    counts = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": F.length(remaining_chars)
        - F.length(F.translate(remaining_chars, _SYMBOLS, "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _count_repeated_words(words),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_letters": word_chars - non_letter_count,
        "n_capitals": F.length(remaining_chars) - non_letter_count,
    }
    return tokenized.select(
        *passthrough_cols,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. A hash check lets most texts skip sorting their n-grams."""
    starts = F.sequence(F.lit(1), F.size(words) - _REPEAT_WINDOW + 1)
    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    ngram_hashes = let(
        word_hashes,
        lambda hashes: F.transform(
            starts, lambda start: F.xxhash64(F.slice(hashes, start, _REPEAT_WINDOW))
        ),
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(offsets: Column) -> Column:
        increments = F.transform(
            offsets,
            lambda start, i: F.least(
                start - F.get(offsets, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return (
        F.when(F.size(words) <= _REPEAT_WINDOW, 0)
        .when(
            F.size(F.array_distinct(ngram_hashes))
            == F.size(words) - _REPEAT_WINDOW + 1,
            0,
        )
        .otherwise(
            let(
                let(
                    F.sort_array(F.transform(starts, build_ngram)), find_repeated_starts
                ),
                count_covered_words,
            )
        )
    )
