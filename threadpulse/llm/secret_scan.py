"""Finding secrets in text with built-in functions only.

Assigned passwords and keys, access keys and long hexadecimal runs are found by
pattern.  Other strings of letters and digits are put to a battery of randomness
tests under the encoding that their characters suggest: a chi-squared test for
uniform use of the alphabet, a test of the number of runs above and below its
middle, and one of the correlation between neighbours.  Natural strings fail.
Which failures count is decided for each class of lengths over the whole corpus
by the Benjamini-Hochberg rule, so that few truly random strings are let go;
the strings left are reported too.

NULL texts count as empty.  Positions are in characters, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.llm.storage import saved

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
# Possible random strings: long, with letters and digits, or letters with a capital after a small one.
CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ["assign", "access", "hex", "random"]
RANDOM = 3

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings from the narrowest on, with the characters in the order of their values.
ALPHABETS = [DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER, UPPER + LOWER,
             UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_"]

SPAN = "struct<start: int, kind: int, end: int, value: string>"
MATCH = "struct<kind: int, gap: int, value: string, good: boolean>"


def _matches(text: Column, pattern: str, kind: int, checked_group: int = 0, least: int = 1) -> Column:
    """All matches in order, each with the number of characters since the one before.

    They are ``good`` if their ``checked_group`` has ``least`` characters.
    """
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(checked_group)).alias("checked"))
    every = F.transform(F.filter(rows, lambda r: r["value"].isNotNull()), lambda r: F.struct(
        F.lit(kind).alias("kind"), F.length(r["gap"]).alias("gap"), r["value"].alias("value"),
        (F.length(r["checked"]) >= least).alias("good")))
    return F.when(text.rlike(pattern), every).otherwise(F.array().cast(f"array<{MATCH}>"))


def _placed(scanned: DataFrame) -> DataFrame:
    """One row per good match with its ``start`` and ``end``; possible random strings only where no other match is."""
    matches = scanned.select("row", F.posexplode("matches").alias("place", "match")).select("row", "place", "match.*").repartition("row")
    length = F.length("value")
    end = F.sum(F.col("gap") + length).over(Window.partitionBy("row", "kind").orderBy("place")).cast("int")
    good = matches.withColumn("end", end).where("good").withColumn("start", F.col("end") - length)
    base = F.col("kind") < RANDOM
    from_left, from_right = Window.partitionBy("row").orderBy("start"), Window.partitionBy("row").orderBy(F.desc("start"))
    apart = good.withColumns({"reach": F.max(F.when(base, F.col("end"))).over(from_left),
                              "next": F.min(F.when(base, F.col("start"))).over(from_right)})
    free = F.coalesce(F.col("reach") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("next") >= F.col("end"), F.lit(True))
    mixed = F.col("value").rlike("[A-Za-z]") & (F.col("value").rlike("[0-9]") | F.col("value").rlike("^[A-Z]*[a-z]+[A-Z][A-Za-z]*$"))
    return apart.where(base | (free & mixed)).select("row", "start", "kind", "end", "value")


def _tail(z: Column) -> Column:
    """The chance that a normal value exceeds ``z`` >= 0, to 1e-7 (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * z)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.exp(-z * z / 2) * 0.3989422804014327 * series


def _with_chance(strings: DataFrame) -> DataFrame:
    """Adds ``p``, the chance that a random string of the same encoding looks as odd as ``string`` in any of the tests."""
    value = F.col("string")
    alphabet = F.coalesce(*[F.when(F.translate(value, a, "") == "", F.lit(a)) for a in ALPHABETS],
                          F.lit(UPPER + LOWER + DIGITS + "+/-_"))
    # Columns of their own, so that they are worked out once per string and not once per character.
    coded = strings.withColumn("alphabet", alphabet).withColumns({
        "k": F.length("alphabet").cast("double"), "n": F.length(value).cast("double"),
        "numbers": F.transform(F.split(value, ""), lambda c: F.instr(F.col("alphabet"), c).cast("double") - 1)})
    k, n, numbers = F.col("k"), F.col("n"), F.col("numbers")
    squares = F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), lambda total, c: total + F.pow(
        n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
    # Wilson and Hilferty: the cube root of chi-squared is nearly normal.
    df = k - 1
    uniform = (F.cbrt((squares * k / n - n) / df) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df))
    pairs = F.arrays_zip(F.slice(numbers, F.lit(1), F.size(numbers) - 1).alias("a"),
                         F.slice(numbers, F.lit(2), F.size(numbers) - 1).alias("b"))
    changes = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + F.when(
        (p["a"] < k / 2) != (p["b"] < k / 2), 1.0).otherwise(0.0))
    middle = (k - 1) / 2
    products = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["a"] - middle) * (p["b"] - middle))
    tested = coded.withColumns({
        "uniform": uniform, "runs": F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4),
        "serial": F.abs(products) / (F.sqrt(n - 1) * (k * k - 1) / 12)})
    least = F.least(F.when(F.col("uniform") > 0, _tail(F.col("uniform"))).otherwise(F.lit(0.5)),
                    2 * _tail(F.col("runs")), 2 * _tail(F.col("serial")))
    return tested.withColumn("p", F.least(F.lit(1.0), 3 * least)).select(*strings.columns, "p")


def _limits(strings: DataFrame, rate: float) -> DataFrame:
    """For each class of lengths, the greatest ``grade`` of failures under the Benjamini-Hochberg rule.

    Chances are graded in twentieths of a power of ten, at most 6,000 grades a class.
    """
    grades = strings.groupBy("length_class", "grade").agg(F.count(F.lit(1)).alias("n"))
    by_class = Window.partitionBy("length_class")
    rank = F.sum("n").over(by_class.orderBy(F.desc("grade")))
    passed = grades.withColumn("good", F.pow(F.lit(10.0), -F.col("grade") / 20) <= rate * rank / F.sum("n").over(by_class))
    return passed.where("good").groupBy("length_class").agg(F.min("grade").alias("limit"))


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """One row per document: ``doc_id`` and ``found``, its spans (``start``, ``kind``, ``end``, ``value``) in order.

    ``kind`` counts through ``KINDS``.  ``rate`` is the share of truly random
    strings accepted among those let go as natural.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    matches = F.concat(_matches(text, ASSIGNED, 0, 2, 12), _matches(text, ACCESS, 1), _matches(text, HEX, 2),
                       _matches(text, CANDIDATE, RANDOM))
    scanned = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                                matches.alias("matches")), "secret-matches")
    is_string = F.col("kind") == RANDOM
    grade = F.least(F.lit(5999), F.floor(-20 * F.log10(F.greatest(F.lit(1e-299), F.col("p"))))).cast("int")
    spans = saved(_with_chance(_placed(scanned).withColumn("string", F.when(is_string, F.col("value"))))
                  .select("row", "start", "kind", "end", "value", F.when(is_string, grade).alias("grade"),
                          F.floor(2 * F.log2(F.length("string"))).cast("int").alias("length_class")), "tested-spans")
    found = (spans.join(F.broadcast(_limits(spans.where(is_string), rate)), "length_class", "left")
             .where(~is_string | F.col("limit").isNull() | (F.col("grade") < F.col("limit")))
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "value"))).alias("found")))
    return scanned.select("row", "doc_id").join(found, "row", "left").select(
        "doc_id", F.coalesce("found", F.array().cast(f"array<{SPAN}>")).alias("found"))


def span_list(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
