"""A scanner for the tags and texts of web pages that reads every character about once.

Broken pages are read to their end as well: each search for the end of a tag, a quoted value or a
comment is made only where that end is known to exist, so no part is searched twice in vain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

NAME = re.compile(r"[a-zA-Z][^\s/>]*")
GAP = re.compile(r"[\s/]*")
ATTRIBUTE = re.compile(r"[^\s/>][^\s/>=]*")
EQUALS = re.compile(r"\s*=\s*")
BARE = re.compile(r"[^\s>]*")
#: What these hold is no markup, up to their end tag.
RAW = {name: re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE) for name in ("script", "style", "textarea", "title")}

Event = tuple[str, str, dict[str, str]]  # "start", "end" or "text"; the tag or text; attributes


def scan(html: str) -> Iterator[Event]:
    """Start tags, end tags and texts in page order, names in lower case and character references decoded.

    Comments, declarations and the contents of scripts, styles, text areas and titles are left out. A
    comment or tag that never ends goes on to the end of the page, as browsers have it.
    """
    last = {end: html.rfind(end) for end in (">", "-->", '"', "'")}
    place = 0
    while place < len(html):
        tag = html.find("<", place)
        if tag < 0:
            tag = len(html)
        begins = html[tag + 1 : tag + 2]
        while tag < len(html) and not (begins in ("!", "?", "/") and begins or begins.isascii() and begins.isalpha()):
            tag = html.find("<", tag + 1)
            tag = len(html) if tag < 0 else tag
            begins = html[tag + 1 : tag + 2]
        if tag > place:
            yield "text", unescape(html[place:tag]), {}
        if tag == len(html):
            return
        if html.startswith("<!--", tag):
            if last["-->"] < tag + 2:
                return
            place = html.index("-->", tag + 2) + 3
            continue
        if last[">"] < tag:
            return
        ends = begins == "/"
        name = NAME.match(html, tag + 1 + ends)
        if name is None:
            place = html.index(">", tag) + 1
            continue
        place, attributes = name.end(), {}
        while True:
            place = GAP.match(html, place).end()
            if place > last[">"]:
                return
            if html[place] == ">":
                break
            key = ATTRIBUTE.match(html, place)
            place, value = key.end(), ""
            if equals := EQUALS.match(html, place):
                place = equals.end()
                quote = html[place : place + 1]
                if quote in ('"', "'") and quote and last[quote] > place:
                    end = html.index(quote, place + 1)
                    value, place = html[place + 1 : end], end + 1
                else:
                    bare = BARE.match(html, place)
                    value, place = bare.group(), bare.end()
            attributes.setdefault(key.group().lower(), unescape(value))
        place += 1
        tag_name = name.group().lower()
        yield "end" if ends else "start", tag_name, attributes
        if not ends and tag_name in RAW:
            end = RAW[tag_name].search(html, place)
            if end is None:
                return
            place = end.start()
