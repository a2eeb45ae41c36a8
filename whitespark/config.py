"""Parameters shared by the review and catalog jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AnalysisConfig:
    """Settings of one analysis.

    ``focal_spellings`` are the lower-cased brand names of the brand under
    study; every other brand is a competitor.  The thresholds are the minimum
    group sizes below which a mart row is not reported.
    """

    focal_spellings: tuple[str, ...] = ("lumièra", "lumiera")
    # Price tier bounds: under ``tier_low`` is budget, up to ``tier_high``
    # inclusive is mid, anything else is premium.
    tier_low: float = 25.0
    tier_high: float = 50.0
    rating_scale_max: int = 5
    min_product_reviews: int = 5
    min_brand_reviews: int = 50
    min_month_reviews: int = 10
    peer_count: int = 5
    evidence_limit: int = 2000
    browse_per_theme: int = 50
    # Quote pools: ratings up to each bound are tried in turn.
    quote_rating_pools: tuple[int, ...] = (2, 3, 4)
    review_rate: float = 0.015
    trial_rate: float = 0.30
    min_page_chars: int = 100
    # Raw text limits applied when the export is loaded.
    max_text_chars: int = 5000
    max_title_chars: int = 500
    max_name_chars: int = 500
    # Values of the recommended column that mean "yes", compared upper-cased.
    truthy: tuple[str, ...] = ("TRUE", "1", "1.0")
    error_markers: tuple[str, ...] = (
        "access denied",
        "page not found",
        "you don't have permission",
    )
    divisions: tuple[str, ...] = ("Luxe", "Consumer Products", "Dermatological", "Professional")
    default_division: str = "Consumer Products"
    focal_division: str = "Luxe"


DEFAULT = AnalysisConfig()
