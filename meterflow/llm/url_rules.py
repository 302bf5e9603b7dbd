"""URL verdicts from host and path rules, and from token combinations mined from labelled urls.

FP-growth finds the token combinations that occur often among labelled urls. Those that mostly
come with the label "bad" become rules. A rule is stored in an inverted index under its
rarest token, so a url meets only the rules that its tokens lead to.

Everything is a DataFrame expression; nothing runs in Python workers.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import saved

# (verdict, host, path): fits the host and its subdomains where the url's path starts with this one
HOST_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
BAD = "label=bad"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The distinct words of a url, in lower case. Numbers of three digits or more name single pages and are left out."""
    words = F.split(F.translate(url, _UPPER, _LOWER), "[^\\p{L}\\p{N}]+")
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(words, F.array()), lambda w: (w != "") & ~w.rlike("^[0-9]{3,}$"))))


def mine_rules(labelled: DataFrame, min_urls: int = 30, min_confidence: float = 0.6) -> DataFrame:
    """Rules (tokens, confidence, support) whose urls are mostly bad.

    A rule rests on at least ``min_urls`` bad urls, however many are labelled.

    ``labelled`` has ``url`` and a boolean ``bad``; rows with a null in either are left out.
    ``support`` is the share of labelled urls that hold the tokens and are bad.
    """
    known = labelled.where("url is not null and bad is not null")
    known = saved(known.select("url", "bad"))
    least = min(1.0, min_urls / max(known.count(), 1))
    items = known.select(F.when(F.col("bad"), F.array_append(url_tokens(F.col("url")), F.lit(BAD))).otherwise(url_tokens(F.col("url"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=least, minConfidence=min_confidence).fit(items)
    return model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).select(F.col("antecedent").alias("tokens"), "confidence", "support")


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct token set of ``urls`` that some rule fits: ``tokens`` and the highest ``confidence``."""
    sets = urls.select(url_tokens(F.col("url")).alias("tokens")).distinct()
    words = sets.select("tokens", F.explode("tokens").alias("token"))
    ruled = rules.select(F.col("tokens").alias("needed"), "confidence")
    wanted = ruled.select(F.explode("needed").alias("token")).distinct()
    frequency = words.join(wanted, "token").groupBy("token").count()
    rarest = ruled.select("needed", "confidence", F.explode("needed").alias("token")).join(frequency, "token").groupBy("needed", "confidence").agg(
        F.min(F.struct("count", "token")).alias("rarest")
    )
    index = rarest.select("needed", "confidence", F.col("rarest.token").alias("token"))
    fits = F.size(F.array_except("needed", "tokens")) == 0
    return words.join(index, "token").where(fits).groupBy("tokens").agg(F.max("confidence").alias("confidence"))


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    host_rules: list[tuple[str, str, str]] = HOST_RULES,
    min_urls: int = 30,
    min_confidence: float = 0.6,
) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest host rule that fits, or null), ``verdict``
    and ``confidence`` (of the strongest mined rule that fits, or null). A host rule decides where one
    fits; otherwise a url is blocked if a mined rule fits it, else allowed.

    Null urls and those without ``://`` have an empty host and path, and are allowed unless mined
    rules fit their words. Repeated rows and null ids are judged like others. Empty tables of
    pages or labels give an empty result or no mined rules. Other columns are ignored.
    """
    rules = saved(mine_rules(labelled, min_urls, min_confidence))
    mined = matching_rules(pages, rules)
    judged = pages.select("page_id", "url", url_tokens(F.col("url")).alias("tokens")).join(mined, "tokens", "left")
    parts = judged.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "confidence")
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    for decision, host, path in sorted(host_rules, key=lambda r: len(r[1] + r[2])):  # the longest is tested first
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return parts.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "confidence")
