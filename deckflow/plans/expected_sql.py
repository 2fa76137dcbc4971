"""Shared fragments of the expected-result SQL that states, for DuckDB over the catalog tables, what
several jobs return. The fragments are plain text; each job's module assembles its own query."""

from __future__ import annotations

def lower(x: str) -> str:
    """Each letter lower-cased by itself."""
    return f"lower(replace({x}, 'İ', 'i'))"


def like_pattern(term: str) -> str:
    """The wrapped term with backslashes that escape nothing special dropped."""
    return f"regexp_replace('%' || {term} || '%', '(\\\\[%_\\\\])|\\\\', '\\1', 'g')"


def matches(name: str, term: str) -> str:
    """Case-insensitive match of a name against a term, wildcards active."""
    return f"({lower(name)} LIKE {lower(like_pattern(term))} ESCAPE '\\')"


# Curated rows of all raw pages, with the page's date and id and the element's position.
CURATED = """
raw_recs AS (
  SELECT snapshot_date, page_id, feed, generate_subscripts(cards, 1) - 1 AS pos, unnest(cards) AS rec FROM raw_pages
),
cur AS (
  SELECT snapshot_date, page_id, feed, pos, coalesce(rec.name, '') AS name, rec.imageUrl AS imageUrl
  FROM raw_recs WHERE rec IS NOT NULL AND rec.imageUrl IS NOT NULL AND rec.imageUrl <> ''
)"""

# Distinct fetches, the counted fetch of each page, and the kept chain of every run and feed,
# walked page by page from page 1. Needs WITH RECURSIVE.
KEPT = """
fl AS (SELECT DISTINCT * FROM fetch_log),
pg AS (SELECT * FROM fl WHERE page_no >= 1 QUALIFY row_number() OVER (PARTITION BY run_id, feed, page_no ORDER BY fetch_id) = 1),
chain AS (
  SELECT run_id, feed, page_no, url, next_url, fetch_id, [url] AS seen FROM pg
  WHERE page_no = 1 AND status = 200 AND (1 <= {cap} OR {cap} <= 0)
  UNION ALL
  SELECT p.run_id, p.feed, p.page_no, p.url, p.next_url, p.fetch_id, list_append(c.seen, p.url)
  FROM chain c JOIN pg p ON p.run_id = c.run_id AND p.feed = c.feed AND p.page_no = c.page_no + 1
  WHERE p.url = c.next_url AND p.status = 200 AND (p.page_no <= {cap} OR {cap} <= 0) AND NOT list_contains(c.seen, p.url)
),
kept AS (SELECT f.* FROM fl f JOIN chain c ON f.fetch_id = c.fetch_id)"""


def kept(cap: int = 5) -> str:
    return KEPT.replace("{cap}", str(cap))


def json_object(body: str) -> str:
    """True when a body is one JSON object."""
    return f"coalesce(CASE WHEN json_valid({body}) THEN json_type({body}) = 'OBJECT' END, false)"


LATEST_RUN = "(SELECT run_id FROM fetch_log GROUP BY run_id ORDER BY min(fetched_at) DESC, run_id DESC LIMIT 1)"
LATEST_DATE = "(SELECT max(snapshot_date) FROM raw_pages)"
