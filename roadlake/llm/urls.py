"""URL filtering with manual rules and a fallback to learned path templates, in plain Spark SQL."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
    when,
)

from roadlake.llm.staging import stage_to_disk
from roadlake.llm.url_templates import TreeSettings, learn_templates, normalize_path
from roadlake.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path in one, such as ``example.com/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_purity: float = 0.6,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The longest matching rule applies, with ties broken by rule order. If none matches, ``rule`` is
    null and the page is blocked if its template's smoothed bad-page rate is at least
    ``min_purity``. ``labels`` has ``page_id`` and a boolean ``bad``; nulls are ignored, and a page
    with conflicting labels counts as bad. A URL that is null or has no ``://`` gets an empty host
    and path. Rows with a null or duplicate id are classified like any other row.
    """
    url = col("url")
    host = col("host")
    path = col("path")
    page_labels = labels.groupBy("page_id").agg(bool_or("bad").alias("bad")).dropna()
    parsed = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    parsed = stage_to_disk(
        lookup_join(
            parsed.withColumn("shape", normalize_path(path)), page_labels, ["page_id"]
        )
    )

    rule_matches = [
        when(rule.fits(host, path), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    template_verdict = when(col("purity") >= min_purity, BLOCK).otherwise(ALLOW)
    decision = coalesce(*rule_matches, array(lit(None), template_verdict))
    return lookup_join(
        parsed, learn_templates(parsed, settings), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        decision[0].alias("rule"),
        decision[1].alias("verdict"),
        "template",
        "purity",
    )
