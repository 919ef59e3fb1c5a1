"""License notice detection by n-gram diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is joined to its occurrences in the templates. Each match votes for
a diagonal: its document position minus its template position. An unmodified notice puts all its
votes on one diagonal, while insertions or deletions shift later votes to a nearby one. Nearby
diagonals are therefore merged, and the span they cover is verified against the template.

Tokenization is the expensive step, so documents that cannot contain a notice are filtered out
first.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbline.llm.license_templates import TEMPLATES, Template
from plumbline.llm.rows import document_key, text_or_empty, join_findings
from plumbline.llm.windows import hashed_windows, matching_windows, window_slice
from plumbline.runtime import create_small_df

# Java regexes use one lookup table for enumerated characters, but test ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_WORD_DELIMITER = f"[{_SEPARATORS}]+"

# Regex alternatives are tried sequentially, so above this limit skipping the prefilter is cheaper.
MAX_FILTER_PHRASES = 100


def word_count(text: Column) -> Column:
    """Count words, defined as runs of ASCII letters, digits and non-ASCII characters."""
    # Padded text has one more delimiter than words. regexp_count would materialize every match.
    delimiters = F.regexp_replace(
        F.concat(F.lit(" "), text, F.lit(" ")),
        f"[^{_SEPARATORS}]*{_WORD_DELIMITER}",
        " ",
    )
    return (F.octet_length(delimiters) - 1).cast("long")


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    gram_words: int = 3,
    max_drift: int = 4,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Add ``licenses``, listing each notice's zero-based word span, label, exact flag and coverage.

    Diagonals up to ``max_drift`` words apart are merged. A span is a notice if its matching words
    cover at least ``min_coverage`` of both the template and the span, and it contains the template's
    required words contiguously. Each occurrence of an exact template is a separate notice, and
    notices from different templates may overlap. Matching ignores case and punctuation.

    Null and empty texts have no notices. All rows are preserved, including duplicates and rows with
    null ids. Other columns pass through, except that an existing ``licenses`` column is replaced.
    """
    key = document_key(id_column, text_column)
    index = _build_template_ngrams(docs.sparkSession, templates, gram_words, max_drift)
    candidates = docs.filter(_may_have_notice(text_or_empty(text_column), index))
    tokenized = candidates.select(
        key.alias("key"), _tokenize(text_or_empty(text_column)).alias("tokens")
    )
    votes = matching_windows(
        tokenized, index, ["key", window_slice("tokens").alias("found")]
    )
    spans = _merge_diagonals(votes.filter("found = gram"))
    length = F.greatest("template.length", F.col("end_word") - F.col("first_word"))
    notice = F.struct(
        "first_word", "end_word", "template.label", "template.exact", "coverage"
    )
    notices = (
        spans.withColumn("coverage", F.size("covered") / length)
        .filter(F.col("coverage") >= min_coverage)
        .filter(F.size(F.array_except("template.required_grams", "grams")) == 0)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(notice)).alias("licenses"))
    )
    return join_findings(
        docs, key, notices, {"licenses": F.coalesce("licenses", F.array())}
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _may_have_notice(text: Column, index: DataFrame) -> Column:
    """Prefilter on each template's first required n-gram, or on any n-gram if none is required."""
    filter_ngrams = index.filter(
        "place = coalesce(array_min(template.required_grams), place)"
    )
    ngrams = [
        row.gram for row in filter_ngrams.select("gram").take(MAX_FILTER_PHRASES + 1)
    ]
    if not 0 < len(ngrams) <= MAX_FILTER_PHRASES:
        return F.lit(True)
    # Words contain no ASCII punctuation, so they need no escaping.
    initials = "".join(sorted({ngram[0][0] for ngram in ngrams}))
    phrases = "|".join(sorted({_WORD_DELIMITER.join(ngram) for ngram in ngrams}))
    return F.concat(F.lit(" "), F.lower(text)).rlike(
        f"[{_SEPARATORS}](?=[{initials}])({phrases})"
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], gram_words: int, max_drift: int
) -> DataFrame:
    """Index template n-grams by position. Templates shorter than ``gram_words`` yield one n-gram."""
    rows = []
    for template_id, template in enumerate(templates):
        word_counts = [
            len(re.findall(_WORD, part)) for part in re.split("[{}]", template.text)
        ]
        length = sum(word_counts)
        width = min(gram_words, length)
        required_positions = set()
        for braced_idx in range(1, len(word_counts), 2):
            start = sum(word_counts[:braced_idx])
            end = sum(word_counts[: braced_idx + 1])
            required_positions.update(
                range(max(0, min(start, end - width)), max(0, end - width) + 1)
            )
        # Cap the drift so that back-to-back notices, one template length apart, are not merged.
        drift = 0 if template.exact else min(max_drift, length // 4)
        if length:
            metadata = (
                template_id,
                template.label,
                template.exact,
                length,
                drift,
                sorted(required_positions),
            )
            rows.append((metadata, template.text, width))
    templates_df = create_small_df(
        spark,
        rows,
        "template struct<number: int, label: string, exact: boolean, length: int, drift: int, "
        "required_grams: array<int>>, text string, width int",
    )
    return hashed_windows(
        templates_df.withColumn("tokens", _tokenize(F.col("text")))
    ).select(
        "hash",
        "width",
        "template",
        F.expr("start AS place"),
        window_slice("tokens").alias("gram"),
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into spans with their ``grams`` and ``covered`` template words."""
    diagonals = votes.groupBy(
        "key", "template", F.expr("start - place AS diagonal")
    ).agg(
        F.min("start").cast("long").alias("first_word"),
        F.max(F.col("start") + F.col("width")).cast("long").alias("end_word"),
        F.max("width").alias("width"),
        F.collect_set("place").alias("grams"),
    )
    window_spec = Window.partitionBy("key", "template").orderBy("diagonal")
    starts_new_run = F.col("diagonal") - F.lag("diagonal").over(window_spec) > F.col(
        "template.drift"
    )
    run_id = F.count_if("apart").over(window_spec)
    runs = diagonals.withColumn("apart", starts_new_run).withColumn("run", run_id)
    covered_sql = (
        "array_distinct(flatten(transform(grams, at -> sequence(at, at + width - 1))))"
    )
    return (
        runs.groupBy("key", "template", "run")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("end_word").alias("end_word"),
            F.max("width").alias("width"),
            F.array_distinct(F.flatten(F.collect_set("grams"))).alias("grams"),
        )
        .withColumn("covered", F.expr(covered_sql))
    )
