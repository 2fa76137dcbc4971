"""URL allow and block rules by a sort-merge range join.

A host is written backwards by its labels (``com.example.www.``), so a host and all its subdomains
form one interval of sorted keys. Each task sorts its URLs by that key and sweeps over them and the
sorted rules together, with a stack of the rules whose interval it is in. Intervals are nested or
apart, never crossing, so rules leave the stack in reverse order. Of the rules on the stack whose
path also fits, the longest decides.

URLs are never shuffled, so a host with a third of all pages stays spread over its tasks. The rules
are the caller's list; each task gets it whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT = "allow"


class Rule(NamedTuple):
    """Judges ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_key(host: str) -> str:
    return ".".join(reversed(host.split("."))) + "."


def rest(url: Column) -> Column:
    """What follows the first ``://``; null if there is none."""
    return F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))


def url_host(url: Column) -> Column:
    """The host, lower-cased in A-Z; '' for null and for texts without ``://``."""
    host = F.regexp_extract(rest(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path, without query and fragment; '' where there is none."""
    return F.coalesce(F.regexp_extract(rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(urls: DataFrame, rules: list[Rule], url: str = "url", default: str = DEFAULT) -> DataFrame:
    """``(row, host, path, rule, verdict)``: each row of ``urls`` as a struct and its verdict.

    ``rule`` is the deciding rule's host and path, null where no rule fits; then ``default`` holds.
    Of rules of equal length the one for the longer host decides, then the one listed first.
    """
    listed = {(r.host, r.path): r for r in reversed(rules)}.values()
    ordered = sorted(((host_key(r.host), r) for r in listed), key=lambda x: x[0].encode("utf-8", "surrogatepass"))

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack: list[tuple[str, Rule]] = []
        ahead = 0
        for batch in batches:
            found = []
            for host, path in zip(batch["host"], batch["path"], strict=True):
                key = host_key(host)
                place = key.encode("utf-8", "surrogatepass")
                while ahead < len(ordered) and ordered[ahead][0].encode("utf-8", "surrogatepass") <= place:
                    while stack and not ordered[ahead][0].startswith(stack[-1][0]):
                        stack.pop()
                    stack.append(ordered[ahead])
                    ahead += 1
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                fits = [r for _, r in stack if path.startswith(r.path)]
                found.append(max(fits, key=lambda r: (len(r.text), len(r.host)), default=None))
            batch["rule"] = [r.text if r else None for r in found]
            batch["verdict"] = [r.verdict if r else default for r in found]
            yield batch.drop(columns="key")

    keyed = urls.select(F.struct("*").alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    labels = F.reverse(F.split("host", r"\."))
    narrow = keyed.withColumn("key", F.concat(F.array_join(labels, "."), F.lit("."))).sortWithinPartitions("key")
    row = keyed.schema["row"].dataType.simpleString()
    return narrow.mapInPandas(sweep, f"row {row}, host string, path string, rule string, verdict string")
