"""Multi-term matching in one pass over each text.

Labelling a review tests well over a hundred rule terms.  Scanning the text
once per term (``contains`` or a regex alternation in the JVM) costs one
pass per term; an Aho-Corasick automaton finds every term in a single pass.
The automaton runs inside a vectorised pandas UDF over Arrow batches and
returns the ids of the terms found; every flag and label is then derived
from that small array by built-in expressions.

Terms marked as rule terms may hold ``.``, which stands for any one
character except a newline.  Such a term is found through its longest
literal piece and confirmed with a regular expression on that text only.

If the automaton library is not installed, the same ids are computed with
built-in ``contains`` and ``rlike`` expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

try:
    import ahocorasick
except ImportError:
    ahocorasick = None

# (term id, term, whether "." is a wildcard)
TermSpec = tuple[tuple[int, str, bool], ...]

_AUTOMATA: dict = {}


def _term_pattern(term: str) -> str:
    return "".join("[^\n]" if ch == "." else re.escape(ch) for ch in term)


def _automaton(spec: TermSpec, inner: bool = True):
    cached = _AUTOMATA.get((spec, inner))
    if cached is not None:
        return cached
    start = "" if inner else r"(?<![^\W_])"
    anchors: dict[str, list] = {}
    always: list = []
    for term_id, term, wildcard in spec:
        if wildcard and "." in term:
            pieces = [p for p in term.split(".") if p]
            check = re.compile(start + _term_pattern(term))
            if not pieces:
                always.append((term_id, check))
                continue
            anchors.setdefault(max(pieces, key=len), []).append((term_id, check))
        else:
            anchors.setdefault(term, []).append((term_id, None if inner else re.compile(start + re.escape(term))))
    automaton = ahocorasick.Automaton()
    for anchor, entries in anchors.items():
        automaton.add_word(anchor, entries)
    if anchors:
        automaton.make_automaton()
    _AUTOMATA[spec, inner] = (automaton if anchors else None, always)
    return _AUTOMATA[spec, inner]


def _find(text: str, automaton, always) -> list[int]:
    found: set[int] = set()
    tried: set[int] = set()
    if automaton is not None:
        for _, entries in automaton.iter(text):
            for term_id, check in entries:
                if term_id in tried:
                    continue
                tried.add(term_id)
                if check is None or check.search(text):
                    found.add(term_id)
    for term_id, check in always:
        if check.search(text):
            found.add(term_id)
    return sorted(found)


def _udf(spec: TermSpec, inner: bool):
    @pandas_udf(T.ArrayType(T.IntegerType()))
    def find_terms(texts: pd.Series) -> pd.Series:
        automaton, always = _automaton(spec, inner)
        return texts.map(lambda s: _find(s, automaton, always) if isinstance(s, str) else [])

    # Marked non-deterministic so the optimizer never copies the call into a
    # pushed-down filter: each text is matched exactly once.
    return find_terms.asNondeterministic()


def _builtin(lowered: Column, spec: TermSpec, inner: bool = True) -> Column:
    hits = []
    for term_id, term, wildcard in spec:
        if not inner or (wildcard and "." in term):
            start = "" if inner else r"(?<![\p{L}\p{N}])"
            pieces = term.split(".") if wildcard else [term]
            hit = lowered.rlike(start + r"[^\n]".join(re.escape(p) for p in pieces))
        else:
            hit = F.contains(lowered, F.lit(term))
        hits.append(F.when(hit, F.lit(term_id)))
    return F.filter(F.array(*hits), lambda x: x.isNotNull()) if hits else F.array().cast("array<int>")


def term_ids(lowered: Column, spec: Sequence[tuple[int, str, bool]], inner: bool = True) -> Column:
    """Ids of the terms found in ``lowered``; empty for NULL text.

    Without ``inner``, a term counts only where no letter or digit stands before it."""
    spec = tuple((int(i), str(t), bool(w)) for i, t, w in spec if t)
    if not spec:
        return F.array().cast("array<int>")
    if ahocorasick is None:
        return F.coalesce(_builtin(lowered, spec, inner), F.array().cast("array<int>"))
    return _udf(spec, inner)(lowered)


def any_of(ids: Column, wanted: Sequence[int]) -> Column:
    """Whether ``ids`` holds any of ``wanted``."""
    if not wanted:
        return F.lit(False)
    return F.arrays_overlap(ids, F.array(*[F.lit(int(i)) for i in sorted(set(wanted))]))


def count_of(ids: Column, wanted: Column) -> Column:
    """How many distinct ids of the array column ``wanted`` are in ``ids``."""
    return F.coalesce(F.size(F.array_intersect(ids, wanted)), F.lit(0))
