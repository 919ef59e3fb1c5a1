"""Finding benchmark items in a corpus, also where their numbers, names or units were changed.

Texts become templates in which those words are typed placeholders. Every window of every document
is hash-joined to the windows of the items, both as plain words and as a template. A template match
counts if its slots are filled consistently: what is one value in the item is one value in the
document, and the other way round. All of it runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import named
from plumbline.llm.rows import document_key, text_or_empty, join_findings
from plumbline.llm.windows import hashed_windows, matching_windows, window_slice
from plumbline.operators.joins import lookup_join
from plumbline.runtime import checkpoint, checkpoint_with_metrics

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"
_TOKEN = r"\p{L}[\p{L}\p{M}]*+|\p{N}++(?:[.,]\p{N}++){0,8}|[%°\p{Sc}]"

# English words that stand for a number, and for a unit of money, size, weight or time.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNIT_WORDS = """
    $ € £ ¥ % ° percent degree degrees cent cents dollar dollars euro euros pound pounds yen
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeter
    centimeters inch inches ft foot feet yard yards mile miles mph kph
    mg kg gram grams kilogram kilograms oz ounce ounces lb lbs ton tons
    ml liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
""".split()
# Words that change along with a name, and words that are no name although they start a sentence.
PRONOUNS = "he she him her his hers himself herself".split()
FUNCTION_WORDS = """
    a after all an and are as at be before but by calculate can compute did do does each every find
    for from given how i if in is it let of on or so solve suppose that the then there these they
    this to was we were what when where which while who why with you
""".split()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.7,
    min_consistency: float = 0.8,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Add ``contaminated``, and the ``leaks``: per item its matched tokens, coverage and changes.

    A document leaks an item if matching windows of ``window`` tokens cover ``min_tokens`` of the
    item's tokens or the share ``min_coverage`` of them. Case, punctuation and spacing do not
    matter. Consistency is the number of different slot values, on the side that has fewer, per
    different pair of values. A leak is ``reworded`` if some slot has another value than the item's.
    Windows that are mostly placeholders count wherever a window of words has placed the item.

    An item shorter than the window must match whole. Null items and those under
    ``min_item_tokens`` tokens prove nothing and are ignored; items with equal tokens are reported
    under their smallest id. Null and empty documents are clean. Every row stays, whatever its id
    and however often it repeats, with its other columns, unless they are named like a result.
    """
    item_rows = benchmark.select(
        named(item_id_column).alias("item_id"), _tokenize(item_text_column)
    )
    items = item_rows.filter(F.size("cased") >= max(1, min_item_tokens)).groupBy(
        "cased"
    )
    windows = _build_item_windows(
        _with_templates(items.agg(F.min("item_id").alias("item_id"))), window
    )
    windows, figures = checkpoint_with_metrics(windows, vague=F.count_if("vague"))

    key = document_key(id_column, text_column)
    keyed = docs.select(key.alias("key"), text_or_empty(text_column).alias("text"))
    texts = _with_templates(keyed.select("key", _tokenize("text")))
    index = windows.filter("NOT vague")
    matches = matching_windows(
        texts, index, ["key", window_slice("words").alias("found")]
    )
    if figures["vague"]:
        matches = _extend_matches(checkpoint(matches), windows.filter("vague"), keyed)
    overlaps = _compute_overlaps(matches, min_consistency)
    leaks = (
        overlaps.filter(
            (F.col("tokens") >= min_tokens) | (F.col("coverage") >= min_coverage)
        )
        .selectExpr("key", "struct(item.item_id, tokens, coverage, reworded) AS leak")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("leak")).alias("leaks"))
    )
    columns = {
        "contaminated": F.isnotnull("leaks"),
        "leaks": F.coalesce("leaks", F.array()),
    }
    return join_findings(docs, key, leaks, columns)


def _tokenize(text_column: str) -> Column:
    return F.regexp_extract_all(text_or_empty(text_column), F.lit(_TOKEN), 0).alias(
        "cased"
    )


def _with_templates(rows: DataFrame) -> DataFrame:
    """Add lower-case ``words`` and their ``template``; each is the ``tokens`` of one of two rows.

    Names are told by their capitals. The plain words are matched too, so that a copy is found
    whatever was done to its case.
    """

    def placeholder(cased: Column, word: Column) -> Column:
        return (
            F.when(word.between("0", ":") | word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(UNIT_WORDS), UNIT)
            .when(word.isin(PRONOUNS), PRONOUN)
            .when((cased != word) & ~word.isin(FUNCTION_WORDS), NAME)
            .otherwise(word)
        )

    return (
        rows.withColumn("words", F.transform("cased", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("cased", "words", placeholder))
        .withColumn("tokens", F.explode(F.array("words", "template")))
    )


def _is_low_information(window: Column) -> Column:
    slots = F.filter(window, lambda token: token.startswith("<"))
    return 2 * F.size(slots) > F.col("width") + 2


def _build_item_windows(items: DataFrame, window: int) -> DataFrame:
    """The windows of the items. The ``vague`` ones are mostly placeholders and say little."""
    windows = hashed_windows(
        items.withColumn("width", F.least(F.size("words"), F.lit(window)))
    )
    item = F.struct(
        "item_id", F.xxhash64("cased").alias("digest"), F.size("words").alias("length")
    )
    return windows.select(
        "hash",
        "width",
        item.alias("item"),
        F.col("start").alias("item_start"),
        window_slice("words").alias("expected"),
        window_slice("template").alias("kinds"),
        _is_low_information(window_slice("tokens")).alias("vague"),
    ).distinct()


def _extend_matches(matches: DataFrame, vague: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the vague windows that match at the same offset as one of their item's ``matches``.

    Each is only sought at that place, so a table of numbers is never paired with every item.
    A run of bare values places nothing, even where it is copied word for word.
    """
    telling = matches.filter(~_is_low_information(F.col("kinds")))
    seeds = telling.selectExpr("key", "item", "start - item_start AS shift").distinct()
    placed = lookup_join(seeds, vague, ["item"]).withColumn(
        "start", F.expr("shift + item_start")
    )
    wanted = checkpoint(placed.drop("shift"))
    seeded = lookup_join(docs, wanted.select("key", "width").distinct(), ["key"])
    windows = hashed_windows(
        _with_templates(seeded.select("key", "width", _tokenize("text")))
    )
    found = windows.select("key", "start", "hash", window_slice("words").alias("found"))
    return matches.unionByName(lookup_join(found, wanted, ["key", "start", "hash"]))


def _compute_overlaps(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Per document and item, the ``tokens`` of the item that accepted windows cover.

    Windows at the same offset form one occurrence, whose slots are checked together. If they are
    inconsistent, only its word-for-word windows count. No set is larger than the item.
    """
    aligned = matches.selectExpr(
        "key",
        "item",
        "item_start",
        "start - item_start AS shift",
        "found = expected AS verbatim",
        "posexplode(arrays_zip(expected, found, kinds)) AS (step, pair)",
    ).filter("pair.expected = pair.found OR startswith(pair.kinds, '<')")
    occurrences = aligned.groupBy("key", "item", "shift").agg(
        F.expr("collect_set(item_start + step) AS matched"),
        F.expr("collect_set(IF(verbatim, item_start + step, NULL)) AS copied"),
        F.collect_set(
            F.when(F.col("pair.kinds").isin(NUMBER, NAME, UNIT), F.col("pair"))
        ).alias("slots"),
    )
    values = F.least(
        *[F.size(F.array_distinct(f"slots.{side}")) for side in ("expected", "found")]
    )
    consistent = values >= min_consistency * F.size("slots")
    changed = F.exists("slots", lambda slot: slot["expected"] != slot["found"])
    covered = occurrences.select(
        "key",
        "item",
        (consistent & changed).alias("reworded"),
        F.explode(
            F.when(consistent, F.col("matched")).otherwise(F.col("copied"))
        ).alias("at"),
    )
    return (
        covered.groupBy("key", "item")
        .agg(
            F.size(F.collect_set("at")).alias("tokens"),
            F.bool_or("reworded").alias("reworded"),
        )
        .withColumn("coverage", F.col("tokens") / F.col("item.length"))
    )
