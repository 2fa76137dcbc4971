"""A plain-Python statement of the search match, used to check the Spark jobs.

Both sides are lower-cased letter by letter ('Σ' is 'σ' and 'İ' is 'i'); then '%' matches any run of characters, '_' any
one character, and a backslash makes the next character literal.
"""

import re


def lower_letters(text: str) -> str:
    return "".join(c.lower()[0] for c in text)


def to_regex(term: str) -> re.Pattern:
    pattern = lower_letters("%" + term + "%")
    out, i = [], 0
    while i < len(pattern):
        c = pattern[i]
        if c == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if c == "%" else "." if c == "_" else re.escape(c))
        i += 1
    return re.compile("".join(out), re.DOTALL)


def matches(name, term) -> bool:
    if term is None or term == "":
        return True
    if name is None:
        return False
    return to_regex(term).fullmatch(lower_letters(name)) is not None
