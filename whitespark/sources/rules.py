"""Keyword rule sets.

The ``rule_terms`` table lists lower-case terms under four rules:
``complaint`` and ``desire`` flag a review, ``theme`` terms name the unmet
need (the label) and are tried in priority order, and ``quote`` terms score
how well a review illustrates its theme.

A rule set is configuration, not data: it is small and fixed in size, so it
is read once into the driver and compiled into column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL_RULES = ("complaint", "desire", "theme", "quote")


@dataclass(frozen=True)
class RuleTerm:
    term_id: int
    rule: str
    label: str | None
    priority: int
    term: str


@dataclass(frozen=True)
class RuleSet:
    terms: tuple[RuleTerm, ...]

    @classmethod
    def from_table(cls, rule_terms: DataFrame) -> "RuleSet":
        rows = (
            rule_terms.select("term_id", "rule", "label", "priority", "term")
            .where(F.col("term").isNotNull() & F.col("rule").isNotNull())
            .collect()
        )
        return cls(tuple(
            RuleTerm(int(r["term_id"]), r["rule"], r["label"], int(r["priority"] or 0), r["term"])
            for r in sorted(rows, key=lambda r: r["term_id"])
        ))

    def terms_of(self, rule: str, label: str | None = None) -> list[str]:
        return [t.term for t in self.terms if t.rule == rule and (label is None or t.label == label)]

    @property
    def complaint_terms(self) -> list[str]:
        return self.terms_of("complaint")

    @property
    def desire_terms(self) -> list[str]:
        return self.terms_of("desire")

    def themes(self) -> list[tuple[str, list[str]]]:
        """Theme labels with their terms, highest priority (smallest number) first."""
        best: dict[str, int] = {}
        for t in self.terms:
            if t.rule == "theme" and t.label is not None:
                best[t.label] = min(best.get(t.label, t.priority), t.priority)
        order = sorted(best, key=lambda lab: (best[lab], lab))
        return [(lab, self.terms_of("theme", lab)) for lab in order]

    @property
    def theme_labels(self) -> list[str]:
        return [label for label, _ in self.themes()]

    def matching_spec(self, rules: tuple[str, ...] = ("complaint", "desire", "theme")) -> list[tuple[int, str, bool]]:
        """(id, term, wildcard) of every term of ``rules``; quote terms are literal."""
        return [(t.term_id, t.term, t.rule != "quote") for t in self.terms if t.rule in rules]

    def ids_of(self, rule: str, label: str | None = None) -> list[int]:
        return [t.term_id for t in self.terms if t.rule == rule and (label is None or t.label == label)]

    def quote_ids(self) -> dict[str, list[int]]:
        """Per theme, one id for each distinct quote term text."""
        out: dict[str, dict[str, int]] = {}
        for t in self.terms:
            if t.rule == "quote" and t.label is not None:
                out.setdefault(t.label, {}).setdefault(t.term, t.term_id)
        return {label: sorted(ids.values()) for label, ids in out.items()}

    def quote_terms(self) -> dict[str, list[str]]:
        out: dict[str, list[str]] = {}
        for t in self.terms:
            if t.rule == "quote" and t.label is not None:
                out.setdefault(t.label, []).append(t.term)
        return out
