"""Which trigrams a text must hold before a regular expression can match it.

The answer is a list of alternatives, each a set of lower-case trigrams: a
text can only match if it holds every trigram of at least one alternative. An
expression without mandatory trigrams has no answer (None).
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser

# More spellings than this of one run of characters are not told apart.
SPELLINGS = 64


def _spellings(item) -> list[str] | None:
    """Every text that one element of an expression can match, if they are few."""
    kind, value = item
    if kind is op.LITERAL:
        return [chr(value).lower()]
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return sorted({chr(v).lower() for _, v in value})
    if kind is op.SUBPATTERN:
        return _all_spellings(value[3])
    if kind is op.BRANCH:
        parts = [_all_spellings(p) for p in value[1]]
        return None if None in parts else sorted({s for p in parts for s in p})
    if kind is op.MAX_REPEAT and value[1] is not op.MAXREPEAT and value[1] <= 4:
        one = _all_spellings(value[2])
        if one is not None:
            return sorted({"".join(p) for n in range(value[0], value[1] + 1) for p in product(one, repeat=n)})
    return None


def _all_spellings(sequence) -> list[str] | None:
    out = [""]
    for item in sequence:
        own = _spellings(item)
        if own is None or len(own) * len(out) > SPELLINGS:
            return None
        out = [a + b for a in out for b in own]
    return out


def required_trigrams(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of mandatory trigrams of ``pattern``, or None if it has none."""
    runs, current = [], [""]
    for item in _parser.parse(pattern):
        own = _spellings(item)
        if own is None or len(own) * len(current) > SPELLINGS:
            runs.append(current)
            current = own if own is not None and len(own) <= SPELLINGS else [""]
        else:
            current = [a + b for a in current for b in own]
    runs.append(current)
    clauses = [{frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run} for run in runs if all(len(s) >= 3 for s in run)]
    if not clauses:
        return None
    found = {frozenset().union(*choice) for choice in product(*clauses)} if len(clauses) < 4 else clauses[0]
    return sorted((f for f in found if not any(g < f for g in found)), key=sorted)
