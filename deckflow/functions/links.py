"""``Link`` headers: the URL that a response names for a relation such as ``next``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL and its parameters, which end at a comma outside quotes.
LINK = r'<([^>]*)>((?:"[^"]*"|[^",])*)'
# The value of the first ``rel`` parameter; quoted values before it may hold semicolons.
REL = r'(?i)^\s*(?:;(?!\s*rel\s*=)(?:"[^"]*"|[^";])*)*;\s*rel\s*=\s*"?([^";\s]*)'


def linked_url(header: Column, relation: str) -> Column:
    """The URL of the first link with ``relation``; null if the header has none."""
    urls, parameters = (F.regexp_extract_all(header, F.lit(LINK), F.lit(group)) for group in (1, 2))
    relations = F.transform(parameters, lambda p: F.lower(F.regexp_extract(p, REL, 1)))
    return F.get(urls, (F.array_position(relations, relation) - 1).cast("int"))


def page_number(url: Column) -> Column:
    """The query parameter ``page`` of a URL as a long; null if it has none."""
    return F.regexp_extract(url, r"[?&]page=([0-9]+)", 1).try_cast("long")
