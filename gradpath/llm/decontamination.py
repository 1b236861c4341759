"""Finds benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template tokens are hash-joined with those of the benchmark.  Where
neighbouring windows match, each value that a placeholder hides in the question
must stand for one value in the document, else the match is a coincidence.
Items that are too short for a window, or hold little but numbers, are searched
for word for word.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradpath.llm.documents import read_table
from gradpath.llm.scratch import stored

WINDOW_TOKENS = 8
MIN_LITERALS = 5  # tokens of a window that are no placeholder
MIN_WINDOWS = 3  # neighbouring windows that must match: ten tokens in a row
BROADCAST_WINDOWS = 1_000_000  # benchmark windows that are joined by broadcast, 40 MB at most

NUMBER, UNIT, NAME = "0", "1", "2"
_NAME_MARK = "\u0001"
_UNITS = (
    "mm|cm|dm|km|m|mg|kg|g|t|ml|cl|l|s|min|h|ms|hz|khz|mhz|ghz|w|kw|mw|kwh|v|a|k|c|f|j|kj|pa|bar|"
    "inch|inches|feet|foot|ft|yard|yards|mile|miles|ounce|ounces|pound|pounds|gallon|gallons|"
    "meter|meters|metre|metres|kilometer|kilometers|kilometre|kilometres|gram|grams|kilogram|kilograms|"
    "liter|liters|litre|litres|second|seconds|minute|minutes|hour|hours|day|days|week|weeks|month|months|"
    "year|years|dollar|dollars|euro|euros|cent|cents|percent|degree|degrees"
)


def _tokens(text: Column) -> Column:
    """The text's tokens, each followed by a space; names inside a sentence carry a mark."""
    marked = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<=[\p{Ll}\p{N},;] )", _NAME_MARK)
    parted = F.regexp_replace(
        marked, r"(?:[^\p{L}\p{M}\p{N}.,\x01]|(?<![0-9])[.,]|[.,](?![0-9]))+", " ")
    return F.concat(F.ltrim(parted), F.lit(" "))


def _template(tokens: Column) -> Column:
    """The tokens lower-cased, with placeholders for numbers, the units after them, and names."""
    named = F.regexp_replace(tokens, r"\x01\S+", NAME)
    numbers = F.regexp_replace(F.lower(named), r"(?=[0-9])(?<!\S)(?!2 )[0-9.,]+(?=\s)", NUMBER)
    return F.regexp_replace(numbers, rf"0 (?<=(?<!\S)0 )(?:{_UNITS})(?=\s)", f"{NUMBER} {UNIT}")


def _every(size: int, tokens: str) -> Column:
    """All stretches of ``size`` tokens."""
    return F.regexp_extract_all(tokens, F.lit(rf"(?=((?:\S++ ){{{size}}}))\S++ "), 1)


def _windows(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (with text) by template window: ``at``, ``template`` and the text's ``tokens``."""
    every = _every(size, "whole")
    return (
        rows.withColumn("tokens", _tokens(F.coalesce(F.col("text").cast("string"), F.lit("")))).drop("text")
        .withColumn("whole", _template(F.col("tokens")))
        .select("*", F.posexplode(every).alias("at", "template")).drop("whole")
    )


def _values(tokens: Column, at: Column, size: int) -> Column:
    plain = F.translate(F.lower(tokens), _NAME_MARK, "")
    return F.slice(F.split(plain, " "), at + 1, size)


def _plain(text: Column) -> Column:
    """The text's lower-cased tokens, each followed by one space."""
    tokens = F.translate(F.lower(_tokens(F.coalesce(text.cast("string"), F.lit("")))), _NAME_MARK, "")
    return F.concat(F.rtrim(tokens), F.lit(" "))


def _literal_leaks(documents: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """(doc_id, item_id, n_windows): documents that hold all of an item's tokens in a row, as they are.

    ``items`` has (item_id, tokens).  Documents are searched once for each window
    length, which is ``size`` or the length of a shorter item.
    """
    items = items.withColumn("window", F.least(F.lit(size), F.size(F.split("tokens", " ")) - 1))
    leaks = None
    for (window,) in items.select("window").distinct().collect():  # no more than ``size`` numbers
        asked = items.where(F.col("window") == window).select(
            "item_id", F.posexplode(_every(window, "tokens")).alias("item_at", "words"))
        lengths = asked.groupBy("item_id").agg(F.max("item_at").alias("last"))
        texts = documents.select("doc_id", F.posexplode(_every(window, "plain")).alias("at", "words"))
        found = (
            texts.join(asked, "words").groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
            .agg(F.countDistinct("item_at").alias("n_windows")).join(lengths, "item_id")
            .where("n_windows > last").groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows"))
        )
        leaks = found if leaks is None else leaks.union(found)
    return leaks


def find_benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_TOKENS, min_windows: int = MIN_WINDOWS
) -> DataFrame:
    """(doc_id, item_id, n_windows): documents that hold a benchmark item or a variant of it.

    A match needs ``min_windows`` windows at the same distance from the item's, or
    all of a shorter item, with consistent slot values.  Items without a window of
    ``MIN_LITERALS`` plain tokens match where all their tokens stand in a row.
    Items of fewer than ``MIN_LITERALS`` tokens, null texts and rows without a
    doc_id or item_id match nothing.  Rows that share
    an id count as one document or item.  Other columns are ignored.
    """
    asked = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null")
    questions = _windows(asked, size)
    slots = F.filter(F.split("template", " "), lambda t: t.isin(NUMBER, UNIT, NAME))
    questions = stored(
        questions.where(F.size(slots) <= size - MIN_LITERALS)
        .select(F.xxhash64("template").alias("key"), "item_id", F.col("at").alias("item_at"),
                F.col("template").alias("item_template"), _values(F.col("tokens"), F.col("at"), size).alias("item_values"))
        .distinct()
    )
    lengths = questions.groupBy("item_id").agg(F.countDistinct("item_at").alias("item_windows"))
    small = questions.count() <= BROADCAST_WINDOWS
    texts = _windows(documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null"), size)
    matches = stored(
        texts.withColumn("key", F.xxhash64("template"))
        .join(F.broadcast(questions) if small else questions, "key").where("template = item_template")
        .select("doc_id", "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("shift"), "template",
                "item_values", _values(F.col("tokens"), F.col("at"), size).alias("values"))
    )
    place = ["doc_id", "item_id", "shift"]
    # A slot value of the question that stands for two values here is a conflict.
    conflicts = (
        matches.select(*place, F.explode(F.arrays_zip(
            F.split(F.rtrim("template"), " ").alias("kind"), F.col("item_values").alias("asked"),
            F.col("values").alias("found"))).alias("slot"))
        .where(F.col("slot.kind").isin(NUMBER, UNIT, NAME))
        .groupBy(*place, "slot.kind", "slot.asked")
        .agg((F.min("slot.found") != F.max("slot.found")).alias("conflict"))
        .where("conflict").select(*place).distinct()
    )
    runs = matches.groupBy(*place).agg(F.countDistinct("item_at").alias("n_windows"))
    leaks = (
        runs.join(conflicts, place, "left_anti").join(lengths, "item_id")
        .where(F.col("n_windows") >= F.least(F.lit(min_windows), F.col("item_windows")))
        .groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows"))
    )
    literal = stored(
        asked.select("item_id", _plain(F.col("text")).alias("tokens")).distinct()
        .where(F.size(F.split("tokens", " ")) > MIN_LITERALS).join(lengths, "item_id", "left_anti"))
    if literal.isEmpty():
        return leaks
    texts = documents.select(F.col("doc_id").cast("long"), _plain(F.col("text")).alias("plain")).where("doc_id is not null")
    return leaks.union(_literal_leaks(texts, literal, size))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds benchmark items, with the items."""
    return find_benchmark_leaks(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
