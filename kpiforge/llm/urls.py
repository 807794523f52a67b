"""URL filters: allow and block rules on hosts and paths.

Every rule is indexed by its rarest literal token. The tokens of a URL fetch
the few rules that can fit it, and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.expressions import ascii_lower

#: A rule list is configuration; beyond this size its join is left to Spark's own choice.
MOST_BROADCAST_RULES = 100_000


class Rule(NamedTuple):
    """``host`` with all its subdomains, where the path starts with ``path``; ``*`` in a path fits any text."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        path = ".*".join(re.sub(r"([^A-Za-z0-9/_ ])", r"\\\1", part) for part in self.path.split("*"))
        return r"(?s)^(?:[^/]*\.)?" + re.sub(r"([^A-Za-z0-9])", r"\\\1", self.host) + path

    @property
    def tokens(self) -> list[str]:
        """Tokens that any fitting URL has whole: not those at a wildcard or at the open end."""
        return [m[0] for m in re.finditer(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*]|$)", self.text)]


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(df: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """``key, host, path, rule, verdict`` for every distinct ``key`` and URL.

    The longest fitting rule decides, the first listed among equals. Where none
    fits, ``rule`` is NULL and the verdict is ``otherwise``. A NULL URL, or one
    without ``://``, has an empty host and path, which no rule fits.
    """
    listed = sorted(rules, key=lambda rule: -len(rule.text))
    common = Counter(token for rule in listed for token in set(rule.tokens))
    index = df.sparkSession.createDataFrame(
        [(place, min(rule.tokens, key=lambda t: (common[t], -len(t), t), default=""), rule.pattern)
         for place, rule in enumerate(listed)], "place int, token string, pattern string")
    chosen = df.sparkSession.createDataFrame(
        [(place, rule.text, rule.verdict) for place, rule in enumerate(listed)], "place int, rule string, verdict string")
    if len(listed) <= MOST_BROADCAST_RULES:
        index, chosen = F.broadcast(index), F.broadcast(chosen)

    urls = df.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    full = F.concat("host", "path")
    # The empty token is part of every URL: it fetches the rules that have no whole token.
    tokens = F.array_distinct(F.concat(F.split(full, "[^A-Za-z0-9]+"), F.array(F.lit(""))))
    fitting = (urls.withColumn("token", F.explode(tokens))
               .join(index, "token", "left")
               .groupBy("key", "host", "path")
               .agg(F.min(F.when(F.rlike(full, F.col("pattern")), F.col("place"))).alias("place")))
    return (fitting.join(chosen, "place", "left")
            .select(F.col("key").alias(key), "host", "path", "rule",
                    F.coalesce("verdict", F.lit(otherwise)).alias("verdict")))
