"""Quality rules with Spark expressions: fixed limits, then robust outliers per language and source.

Texts that pass the fixed limits become vectors of transformed statistics. For
every language and source, the minimum-covariance-determinant estimate describes
the tightest three quarters of the vectors, and a text far from that core by
Mahalanobis distance is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.runtime import stored

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: The statistics, each with the least standard deviation that a group is taken to have.
FEATURES = {"log_words": 0.25, "word_length": 0.4, "symbols": 0.1, "dup_lines": 0.1, "repeats": 0.1}
#: Median of the chi-squared distribution with as many degrees of freedom as there are statistics.
CHI2_MEDIAN = 4.351


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use).getItem(0)


def _repeat_words(words: Column, window: int = 8) -> Column:
    """Words inside runs of ``window`` words that occur twice or more in the same text."""

    def covered(at: Column) -> Column:
        step = F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window))))
        return F.aggregate(step, F.lit(0), lambda a, b: a + b)

    def repeated(ranked: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ranked, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(ranked, i + 1)["h"] == x["h"], F.lit(False))
        return _let(F.sort_array(F.transform(F.filter(ranked, same), lambda x: x["i"])), covered)

    def windows(hashes: Column) -> Column:
        at = F.sequence(F.lit(1), F.size(hashes) - (window - 1))
        return F.transform(at, lambda i: F.xxhash64(F.slice(hashes, i, window)))

    def count(found: Column) -> Column:
        ranked = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), _let(ranked, repeated)).otherwise(0)

    long_enough = F.size(words) >= window
    return F.when(long_enough, _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(windows(h), count))).otherwise(0)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` in place of the text.

    A null or blank text has zeros.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    bare = text
    for c in SYMBOLS:
        bare = F.replace(bare, F.lit(c), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    counts = lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeat_words(w).alias("n_repeat_words"))
    rest = [c for c in docs.columns if c != text_col]
    found = docs.select(
        *rest,
        F.explode(F.array(_let(words, counts))).alias("_w"),
        (F.octet_length(text) - F.octet_length(bare)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    return found.select(
        *rest, *(F.col(f"_w.{c}").cast("long").alias(c) for c in ("n_words", "word_chars")), "n_symbols", "n_dup_lines",
        F.col("_w.n_repeat_words").cast("long").alias("n_repeat_words"),
    )


def _features(df: DataFrame) -> DataFrame:
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    made = {
        "log_words": F.log(n), "word_length": F.col("word_chars") / n, "symbols": F.sqrt(F.col("n_symbols") / n),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / n), "repeats": F.col("n_repeat_words") / n,
    }
    return df.withColumns(made)


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance to a row's estimate: means ``m_`` and the inverse Cholesky factor ``w_``."""
    total = F.lit(0.0)
    for i in range(len(names)):
        y = F.lit(0.0)
        for j in range(i + 1):
            y = y + F.col(f"w_{i}_{j}") * (F.col(names[j]) - F.col(f"m_{j}"))
        total = total + y * y
    return total


def _whitened(moments: DataFrame, names: list[str]) -> DataFrame:
    """``group``, means and inverse Cholesky factor from means ``m_`` and covariances ``c_``."""
    p, df = len(names), moments
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            floor = F.lit(FEATURES[names[i]] ** 2 * 0.5)
            df = df.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, floor)) if i == j else rest / F.col(f"l_{j}_{j}"))
    for i in range(p):
        for j in range(i, -1, -1):
            part = F.lit(1.0 if i == j else 0.0)
            for k in range(j, i):
                part = part - F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}")
            df = df.withColumn(f"w_{i}_{j}", part / F.col(f"l_{i}_{i}"))
    return df.select("group", *(f"m_{i}" for i in range(p)), *(f"w_{i}_{j}" for i in range(p) for j in range(i + 1)))


def robust_estimates(rows: DataFrame, names: list[str], core: float = 0.75, steps: int = 5) -> DataFrame:
    """Minimum-covariance-determinant estimates of every ``group`` by concentration steps.

    Starts from medians and absolute deviations. Each step keeps the ``core`` share of
    rows nearest to the last estimate, which never raises the determinant. Also
    gives ``middle``, the median squared distance of the group's rows.
    """
    medians = rows.groupBy("group").agg(*(F.percentile_approx(c, 0.5, 1000).alias(f"m_{i}") for i, c in enumerate(names)))
    spread = rows.join(medians, "group").groupBy("group").agg(
        *(F.first(f"m_{i}").alias(f"m_{i}") for i in range(len(names))),
        *(F.percentile_approx(F.abs(F.col(c) - F.col(f"m_{i}")), 0.5, 1000).alias(f"d_{i}") for i, c in enumerate(names)),
    )
    start = spread.select("group", *(f"m_{i}" for i in range(len(names))), *(
        (F.pow(F.col(f"d_{i}") * 1.4826, 2) + FEATURES[names[i]] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
        for i in range(len(names)) for j in range(i + 1)
    ))
    estimate = stored(_whitened(start, names), "estimates")
    for _ in range(steps):
        near = rows.join(estimate, "group").withColumn("d2", _distance(names)).select("group", "d2", *names)
        limit = near.groupBy("group").agg(F.percentile_approx("d2", core, 1000).alias("limit"))
        kept = near.join(limit, "group").where("d2 <= limit").groupBy("group").agg(
            *(F.avg(c).alias(f"m_{i}") for i, c in enumerate(names)),
            *((F.covar_pop(names[i], names[j]) + (FEATURES[names[i]] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}") for i in range(len(names)) for j in range(i + 1)),
        )
        estimate = stored(_whitened(kept, names), "estimates")
    middle = rows.join(estimate, "group").groupBy("group").agg(F.percentile_approx(_distance(names), 0.5, 1000).alias("middle"))
    return stored(estimate.join(middle, "group"), "estimates")


def judge(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_group: int = 200, cutoff: float = 110.0
) -> DataFrame:
    """Statistics and verdict of every document: ``base_failed``, ``distance2`` and ``kept``.

    A text fails the fixed limits with under 20 words, or with over 30 % of its words in repeated
    runs of 8. The rest is kept if its squared distance is at most ``cutoff``, distances
    scaled so that a group's median is that of normal data. A language and source with
    under ``least_group`` texts is judged with its language, and a language with fewer with
    all texts. A null language or source is a value of its own. No rows give no rows.
    """
    base = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    counted = text_statistics(base)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = stored(_features(counted.withColumn("base_failed", failed)), "text-statistics")

    names = list(FEATURES)
    fit = rows.where("not base_failed")
    whole = F.lit("all")
    tongue = F.concat(F.lit("lang "), F.coalesce(F.to_json(F.struct("lang")), F.lit("")))
    place = F.concat(F.lit("source "), F.to_json(F.struct("lang", "source")))
    levels = fit.select(F.explode(F.array(whole, tongue, place)).alias("group"), *names)
    sizes = levels.groupBy("group").agg(F.count("*").alias("n")).where((F.col("n") >= least_group) | (F.col("group") == "all")).select("group")
    estimates = robust_estimates(stored(levels.join(sizes, "group"), "statistics-by-group"), names)
    scored = rows.withColumns({"_place": place, "_tongue": tongue})
    known = estimates.select("group")
    at = scored.join(known.withColumnRenamed("group", "_p"), F.col("_place") == F.col("_p"), "left").join(
        known.withColumnRenamed("group", "_t"), F.col("_tongue") == F.col("_t"), "left"
    )
    chosen = at.withColumn("group", F.coalesce("_p", "_t", whole)).join(estimates, "group", "left")
    distance = _distance(names) * CHI2_MEDIAN / F.greatest(F.col("middle"), F.lit(CHI2_MEDIAN / 4))
    keep = ~F.col("base_failed") & F.coalesce(F.col("distance2") <= cutoff, F.lit(True))
    return chosen.withColumn("distance2", distance).withColumn("kept", keep).select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance2", "lang", "source"
    )
