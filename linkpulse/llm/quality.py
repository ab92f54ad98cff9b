"""Document quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a built-in column expression, so the whole check runs inside
the scan's stage, without user functions and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for with this be are as on it at by from or an was "
    "der die das und in zu den ist von mit im für auf des ein eine nicht auch sich "
    "le la les de des et en un une du que qui dans pour est sur par au avec "
    "el los las y que en un una por con no se para del al es lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """A document breaks the rule if the measure is below `least` or above `most`."""

    name: str
    least: float | None = None
    most: float | None = None


#: Measures are named in `ratios`. Limits are wide: they catch junk, not unusual prose.
RULES = (
    Rule("n_words", least=50),
    Rule("mean_word_length", least=2, most=20),
    Rule("symbol_ratio", most=0.25),
    Rule("stop_word_ratio", least=0.02),
    Rule("dup_line_ratio", most=0.5),
)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def _distinct_lost(values: Column) -> Column:
    return (F.size(values) - F.size(F.array_distinct(values))).cast("long")


def _place_recurring(df: DataFrame) -> DataFrame:
    """Adds `_again`: ascending places of the windows that occur more than once.

    Equal hashes are neighbours in hash order. Each step is a column of its own,
    because an expression inside a lambda runs once for every element.
    """
    df = df.withColumn("_placed", F.when(_distinct_lost(F.col("_windows")) > 0, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).otherwise(F.array()))
    same = lambda x, k: F.coalesce(F.get("_placed", k)["h"] == x["h"], F.lit(False))
    return df.withColumn("_again", F.sort_array(F.transform(
        F.filter("_placed", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])))


def _covered(places: str) -> Column:
    """Words covered by windows of three that start at these places."""
    following = lambda k: F.coalesce(F.get(places, k + 1), F.lit(2**31 - 1))
    reach = F.transform(places, lambda i, k: F.least(following(k) - i, F.lit(3)))
    return F.aggregate(reach, F.lit(0).cast("long"), lambda n, x: n + x)


def measured(docs: DataFrame) -> DataFrame:
    """Adds a struct column `measures` with counts over the whole text; null counts as an empty text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    step = docs.withColumns({"_text": text, "_words": _words(text)})
    n = F.size("_words")
    step = step.withColumns({
        "_windows": F.when(n > 2, F.transform(
            F.slice("_words", 1, F.greatest(n - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))).otherwise(F.array().cast("array<bigint>")),
        "_lines": F.transform(F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.xxhash64(x)),
    })
    step = _place_recurring(step)
    stop = F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))
    measures = F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.translate("_text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _distinct_lost(F.col("_lines")).alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        _covered("_again").alias("n_repeat_words"),
        F.size(stop).cast("long").alias("n_stop_words"),
    )
    # A generator keeps later filters from being pushed into, and so repeating, the expressions above.
    return step.select(*(c for c in docs.columns if c != "measures"), F.explode(F.array(measures)).alias("measures"))


def ratios(m: Column) -> dict[str, Column]:
    """The measures that rules can name, from the struct of counts."""
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    return {
        "n_words": m["n_words"],
        "mean_word_length": share(m["word_chars"], m["n_words"]),
        "symbol_ratio": share(m["n_symbols"], m["word_chars"]),
        "stop_word_ratio": share(m["n_stop_words"], m["n_words"]),
        "dup_line_ratio": share(m["n_dup_lines"], m["n_lines"]),
        "repeat_word_ratio": share(m["n_repeat_words"], m["n_words"]),
    }


def broken_rules(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a document breaks, compiled from the table."""
    measure, tests = ratios(m), []
    for r in rules:
        outside = F.lit(False)
        if r.least is not None:
            outside = outside | (measure[r.name] < r.least)
        if r.most is not None:
            outside = outside | (measure[r.name] > r.most)
        tests.append(F.when(outside, F.lit(r.name)))
    return F.array_compact(F.array(*tests))


def check_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds `measures`, `base_failed`, `broken` (rules broken) and `kept` to each document.

    Reads `text`. `base_failed` marks texts of fewer than 50 words or with more
    than half their words in repeated three-word windows; such texts are never
    kept. A null text counts as empty and fails. Existing columns named like the
    added ones are replaced.
    """
    m = F.col("measures")
    return (measured(docs)
            .withColumn("base_failed", (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"]))
            .withColumn("broken", broken_rules(m, rules))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0)))
