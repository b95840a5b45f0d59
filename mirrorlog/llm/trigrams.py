"""Which trigrams a text must contain to match a regular expression.

A query is a list of alternatives, each a set of trigrams that must all occur.
Every text that matches satisfies the query; the reverse need not hold. None
means that the expression has no mandatory trigram.
"""

from __future__ import annotations

from itertools import product
from re import _constants as ops
from re import _parser

Query = list[frozenset[str]]

#: An optional or alternative part is spelled out up to this many strings; beyond, it splits the expression.
MOST_STRINGS = 32


def _strings(items) -> list[str] | None:
    """All strings that a part of an expression can match, when they are few."""
    out = [""]
    for op, value in items:
        if op is ops.LITERAL:
            part = [chr(value)]
        elif op is ops.SUBPATTERN:
            part = _strings(value[3])
        elif op is ops.BRANCH:
            branches = [_strings(b) for b in value[1]]
            part = None if None in branches else sorted({s for b in branches for s in b})
        elif op is ops.IN and all(o is ops.LITERAL for o, _ in value):
            part = [chr(v) for _, v in value]
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[1] != ops.MAXREPEAT and value[1] <= 4:
            once = _strings(value[2])
            part = None if once is None else sorted({"".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)})
        elif op is ops.AT:
            part = [""]
        else:
            return None
        if part is None or len(out) * len(part) > MOST_STRINGS:
            return None
        out = sorted({a + b for a in out for b in part})
    return out


def _shortest(alternatives: set[frozenset[str]]) -> Query:
    """Without the alternatives that ask for more than another one."""
    return sorted((a for a in alternatives if not any(b < a for b in alternatives)), key=sorted)


def _of_strings(strings: list[str]) -> Query | None:
    if min(map(len, strings)) < 3:
        return None
    return _shortest({frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in strings})


def _all(a: Query | None, b: Query | None) -> Query | None:
    """Both queries must hold; an unwieldy product keeps the first only, which is still necessary."""
    if a is None or b is None or len(a) * len(b) > MOST_STRINGS:
        return a if a is not None else b
    return _shortest({x | y for x in a for y in b})


def _query(items) -> Query | None:
    found, run = None, []
    for item in [*items, None]:
        if item is not None and _strings([*run, item]) is not None:
            run.append(item)
            continue
        found = _all(found, _of_strings(_strings(run)))
        run = [] if item is None or _strings([item]) is None else [item]
        if item is None or run:
            continue
        op, value = item
        if op is ops.SUBPATTERN:
            found = _all(found, _query(value[3]))
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] > 0:
            found = _all(found, _query(value[2]))
        elif op is ops.BRANCH:
            branches = [_query(b) for b in value[1]]
            if None not in branches:
                found = _all(found, _shortest({t for b in branches for t in b}))
    return found


def trigram_query(pattern: str) -> Query | None:
    """The query of a regular expression, in lower case so that it serves any case."""
    return _query(_parser.parse(pattern))
