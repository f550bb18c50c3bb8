"""URL filter: hand-written rules first, a character model for the rest.

Rules allow or block hosts with their subdomains, from a path downwards.  URLs
that no rule fits are judged by how they are spelled.  Two variable-order
Markov models, one of accepted and one of rejected URLs, give each character a
probability after the characters before it, and the difference of their log
likelihoods per character decides.  Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.operators.joins import balanced_join
from vitrina.session import checkpoint_root, read_table

RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
ORDER = 4  # characters of context
PIECE = 200  # characters of a URL looked at together
WEIGHT = 2.0  # of the shorter context's estimate, in characters seen
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in small letters and the path; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), CAPITALS, SMALL)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """A struct of the ``verdict`` and ``rule`` of the longest rule that fits, or null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, below = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + below))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _grams(spelling: str, order: int) -> Column:
    """For each character, itself after 0 to ``order`` characters of context.

    Long text is cut into pieces first, for finding a place in a text takes time
    in proportion to the text.
    """
    padded = F.concat(F.lit("^" * order), F.col(spelling), F.lit("$"))
    starts = F.sequence(F.lit(1), F.length(spelling) + 1, F.lit(PIECE))
    pieces = F.transform(starts, lambda start: F.substring(padded, start, PIECE + order))
    return F.flatten(F.transform(pieces, lambda piece: F.flatten(F.transform(
        F.sequence(F.lit(order + 1), F.length(piece)), lambda end: F.transform(
            F.sequence(F.lit(1), F.lit(order + 1)), lambda size: F.substring(piece, end - size + 1, size))))))


def train_url_models(urls: DataFrame, order: int = ORDER, weight: float = WEIGHT) -> DataFrame:
    """``gram`` and ``gain``: what the last character of a gram adds to the log-likelihood difference.

    ``urls`` has ``spelling`` and ``accepted`` (boolean).  A character counts by
    the longest context that is known.  Estimates of longer contexts are
    smoothed with those of shorter ones, and ``gain`` is the change from one
    to the next, so the gains of all known grams that end in a character add
    up to its log-likelihood ratio.
    """
    seen = urls.select("accepted", F.explode(_grams("spelling", order)).alias("gram")).groupBy("gram").agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")).checkpoint()
    context = Window.partitionBy(F.length("gram"), F.expr("substring(gram, 1, length(gram) - 1)"))
    seen = seen.select("*", F.length("gram").alias("size"), *[F.sum(c).over(context).alias(f"all_{c}") for c in ("yes", "no")])
    uniform = 1 / 256
    level = None
    models = []
    for length in range(1, order + 2):
        own = seen.where(F.col("size") == length)
        if level is None:
            own = own.select("*", *[F.lit(uniform).alias(f"short_{c}") for c in ("yes", "no")])
        else:
            short = level.select(F.col("gram").alias("end"), *[F.col(f"p_{c}").alias(f"short_{c}") for c in ("yes", "no")])
            own = balanced_join(own.withColumn("end", F.expr("substring(gram, 2)")), short, ["end"], ["end"]).drop("end")
        level = own.select("*", *[
            ((F.col(c) + weight * F.col(f"short_{c}")) / (F.col(f"all_{c}") + weight)).alias(f"p_{c}") for c in ("yes", "no")])
        gain = F.log(F.col("p_yes") / F.col("p_no")) - F.log(F.col("short_yes") / F.col("short_no"))
        models.append(level.select("gram", gain.alias("gain")))
    result = models[0]
    for model in models[1:]:
        result = result.union(model)
    return result.checkpoint()


def score_urls(urls: DataFrame, model: DataFrame, order: int = ORDER) -> DataFrame:
    """``urls`` with ``score``, the log-likelihood difference per character.

    Rows that agree in all columns are scored once and come back as often as
    they were.
    """
    keys = ["row_key", "row_check"]
    counted = urls.groupBy(*urls.columns).agg(F.count("*").alias("times")).select(
        "*", F.xxhash64(*urls.columns).alias(keys[0]), F.xxhash64(F.lit(1), *urls.columns).alias(keys[1])).checkpoint()
    parts = counted.select(*keys, F.explode(_grams("spelling", order)).alias("gram"))
    parts = balanced_join(parts, model, ["gram"], ["gram"], "left")
    gains = parts.groupBy(*keys).agg(F.coalesce(F.sum("gain"), F.lit(0.0)).alias("gain"))
    scored = counted.join(gains, keys)
    score = (F.col("gain") / (F.length("spelling") + 1)).alias("score")
    return scored.select("*", score, F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select(*urls.columns, "score")


def best_threshold(scored: DataFrame) -> float:
    """The score from which accepting makes the fewest errors, both classes counting the same.

    ``scored`` has ``accepted`` and ``score``; only counts of scores, rounded to
    hundredths within -5 and 5, are compared.  0 if a class is missing.
    """
    step = F.round(F.greatest(F.least("score", F.lit(5.0)), F.lit(-5.0)), 2).alias("score")
    steps = scored.groupBy(step).agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    above, everything = Window.orderBy(F.desc("score")), Window.partitionBy()
    right = F.try_divide(F.sum("yes").over(above), F.sum("yes").over(everything))
    wrong = F.try_divide(F.sum("no").over(above), F.sum("no").over(everything))
    best = steps.select("score", (right - wrong).alias("margin")).dropna().orderBy(F.desc("margin"), F.abs("score")).first()
    return best.score - 0.005 if best else 0.0


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for every row of ``pages``.

    What the rules say of other URLs is what the models learn from: four fifths
    of those URLs train them and one fifth sets the threshold.  ``score`` is
    null where a rule decides.  A URL without host and path, or null, is
    blocked.  Without URLs of both kinds to learn from, the rest is allowed.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    parts = parts.select("page_id", "host", "path", "found.rule", "found.verdict", F.concat("host", "path").alias("spelling"))
    ruled = parts.where("verdict is not null")
    known = ruled.select("spelling", (F.col("verdict") == "allow").alias("accepted"))
    test = F.pmod(F.xxhash64("spelling"), F.lit(5)) == 0
    checkpoint_root(pages.sparkSession)
    model = train_url_models(known.where(~test))
    threshold = best_threshold(score_urls(known.where(test), model))
    rest = score_urls(parts.where("verdict is null").drop("rule", "verdict"), model)
    allowed = (F.col("score") >= threshold) & (F.col("spelling") != "")
    rest = rest.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
                       F.when(allowed, "allow").otherwise("block").alias("verdict"), "score")
    return ruled.select("page_id", "host", "path", "rule", "verdict", F.lit(None).cast("double").alias("score")).union(rest)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, judged by its URL alone."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))
