"""URL filtering by rules, and by character language models where no rule applies.

Two Markov models of variable order learn how accepted and rejected URLs are
spelled. A context is used as far back as it was seen, and its estimate is
smoothed with those of all shorter ones. A URL is judged by the difference of
its log-likelihoods under the two models, divided by its length, against a
threshold calibrated on URLs that the models haven't seen.

Both models are one Spark table with a row for each distinct step, that is a
character with those before it. No context is left out, however many there are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, MapType, StringType

from cohortlake.llm.frequencies import stored, stored_frequencies, summed_values

#: Characters that the longest context has.
ORDER = 5
_ALPHABET = 256
_BINS = 100


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column | str) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as small letters; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


@F.pandas_udf(MapType(StringType(), IntegerType()))
def steps_of(addresses: pd.Series) -> pd.Series:
    """How often each step stands in an address: a character after the ``ORDER`` characters before it.

    Digits are all alike, and the ends are marked.
    """

    def steps(address: str) -> Counter[str]:
        text = "\t" * ORDER + re.sub(r"[0-9]", "0", address) + "\n"
        return Counter(text[at : at + ORDER + 1] for at in range(len(text) - ORDER))

    return addresses.fillna("").map(steps)


def step_ratios(steps: DataFrame) -> DataFrame:
    """Adds ``log_ratio`` to ``steps`` (key, accepted, rejected, more): how much likelier accepted addresses have a step.

    ``accepted`` and ``rejected`` say how often the step was learned, zero
    included. A context's estimate gives the next shorter one as much weight as
    the context has different followers. No key of a join or window has more
    rows than there are characters.
    """
    ends = F.explode(F.transform(F.sequence(F.lit(1), F.lit(ORDER + 1)), lambda n: F.right("key", n))).alias("end")
    of_end = steps.select(ends, "accepted", "rejected").groupBy("end").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    context = Window.partitionBy(F.expr("left(end, length(end) - 1)"))
    sides = ("accepted", "rejected")
    counts = stored(
        of_end.select(
            "end", F.length("end").alias("length"), *sides,
            *(F.sum(side).over(context).alias(f"{side}_all") for side in sides),
            *(F.count_if(F.col(side) > 0).over(context).alias(f"{side}_kinds") for side in sides),
        )
    )

    def share(side: str, shorter: Column) -> Column:
        seen, kinds = F.col(f"{side}_all"), F.col(f"{side}_kinds")
        return F.when(seen > 0, (F.col(side) + kinds * shorter) / (seen + kinds)).otherwise(shorter)

    shares = counts.where("length = 1").select("end", *(share(side, F.lit(1 / _ALPHABET)).alias(side) for side in sides))
    for length in range(2, ORDER + 2):
        shorter = shares.select(F.col("end").alias("shorter"), *(F.col(side).alias(f"{side}_shorter") for side in sides))
        longer = counts.where(F.col("length") == length).withColumn("shorter", F.right("end", F.lit(length - 1)))
        shares = longer.join(shorter, "shorter").select("end", *(share(side, F.col(f"{side}_shorter")).alias(side) for side in sides))
    ratios = shares.select(F.col("end").alias("key"), F.ln(F.col("accepted") / F.col("rejected")).alias("log_ratio"))
    return steps.join(ratios, "key")


def with_difference(addresses: DataFrame) -> DataFrame:
    """Adds ``difference`` to rows with an ``address`` and ``accepted``: true, false, or null where that isn't known.

    It is the address's log-likelihood as accepted less that as rejected, per
    character, after learning from all rows with ``accepted`` that aren't
    ``held``. It is null for all rows unless some were accepted and some rejected.
    """
    rows = stored_frequencies(addresses.withColumn("frequencies", steps_of("address")))
    entries = rows.select(F.explode("frequencies").alias("key", "times"), F.when(~F.col("held"), F.col("accepted")).alias("side"))
    steps = stored(
        entries.groupBy("key").agg(
            F.count("*").alias("n_rows"),
            F.sum(F.when(F.col("side"), F.col("times")).otherwise(0)).alias("accepted"),
            F.sum(F.when(~F.col("side"), F.col("times")).otherwise(0)).alias("rejected"),
        )
    )
    if not all(steps.agg(F.sum("accepted"), F.sum("rejected")).first()):
        return rows.drop("frequencies", "row").withColumn("difference", F.lit(None).cast("double"))
    summed = summed_values(rows, stored(step_ratios(steps)), ["log_ratio"])
    # Sums of the same numbers in another order differ in the last digits.
    return summed.withColumn("difference", F.round(F.col("log_ratio") / (F.length("address") + 1), 9)).drop("log_ratio")


def _threshold(bins: pd.DataFrame) -> float:
    """Where the error shares of both sides are least together, midway to the next lower difference seen.

    It is 0 if a side is missing.
    """
    table = bins.pivot_table(index="bin", columns="accepted", values="count", fill_value=0)
    if table.shape[1] < 2:
        return 0.0
    shares = table / table.sum()
    wrong = shares[True].cumsum().shift(fill_value=0) + 1 - shares[False].cumsum().shift(fill_value=0)
    best = int(wrong.to_numpy().argmin())
    return float(wrong.index[best] + wrong.index[max(best - 1, 0)]) / 2 / _BINS


def judged_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Judge the urls of ``pages`` (page_id, url) by ``rules``, and the rest by what the rules' own urls look like.

    Returns page_id, host, path, rule (null if none fits), difference and
    verdict. One known address in five is kept from the models for the
    threshold, which is set where the shares of accepted and rejected ones on
    the wrong side are smallest together. A url without a host is as unknown as
    an empty one: it is allowed unless a rule blocks it. So are all urls if the
    rules don't both allow and block some; their difference is null.
    """
    located = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    matched = located.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "address", F.concat("host", "path")
    )
    known = matched.withColumns(
        {"accepted": F.col("match.verdict") == "allow", "held": F.pmod(F.xxhash64("address"), F.lit(5)) == 0}
    )
    scored = stored(with_difference(known))
    in_bin = F.round(F.col("difference") * _BINS).cast("int").alias("bin")
    bins = scored.where("held AND accepted IS NOT NULL AND difference IS NOT NULL").groupBy("accepted", in_bin).count().toPandas()
    likely = F.coalesce(F.col("difference") >= _threshold(bins), F.lit(True)) | (F.col("host") == "")
    return scored.select(
        "page_id", "host", "path", "match.rule", "difference",
        F.coalesce("match.verdict", F.when(likely, "allow").otherwise("block")).alias("verdict"),
    )
