"""Matching options: constants of the record-linkage rules and switchable behaviours.

The defaults reproduce the matching rules as originally written. ``CORRECTED``
switches the five behaviours that contradict their own intent:

* ``pos_grain``: receipt totals per ``(txn_id, upc)`` ("item") or per whole
  receipt ("basket"). Item grain compares one product's receipt total with a
  whole-order total, so a perfect multi-item match shows a quantity gap.
* ``window_end``: a derived search window ends six days after the earliest
  ("min") or the latest ("max") delivery.
* ``sales_gap``: the final choice prefers the least signed gap
  ``order_sales - pos_sales`` ("signed", which favours the largest receipt) or
  the least absolute gap ("absolute").
* ``final_overlap``: the last tie-break prefers the fewest ("fewest") or the
  most ("most") matched line pairs.
* ``line_ratio``: the greatest ratio of order lines to receipt lines wins
  ("largest") or the one nearest 1 ("nearest_one").
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class MatchOptions:
    # Receipt totals grain: "item" or "basket".
    pos_grain: str = "item"
    # End of a derived window: six days after the "min" or "max" delivery date.
    window_end: str = "min"
    # Final sales key: "signed" or "absolute" gap.
    sales_gap: str = "signed"
    # Final matched-pairs tie-break: "fewest" or "most".
    final_overlap: str = "fewest"
    # Size-ratio key: "largest" or "nearest_one".
    line_ratio: str = "largest"
    # Which four characters of the tender account are compared: "prefix" or "suffix".
    account_match: str = "prefix"
    # Account codes of the delivery platform's payment cards.
    tender_codes: tuple[str, ...] = ("5391", "5553")
    # Days before and after the earliest delivery that a derived window spans.
    days_before: int = 2
    days_after: int = 6
    # Order items that are fees rather than products.
    fee_items: tuple[str, ...] = ("Bag Fee",)
    # Fulfilment types that mean the line was substituted.
    substitution_types: tuple[str, ...] = ("Substitution Item", "Substitution Item - special request")
    # Receipt product type that marks a promotion line.
    promo_type: str = "Promo"
    # Register codes that are never products (bag fee and a fee code).
    excluded_upcs: tuple[str, ...] = ("85249700848", "487")
    # Description rules that mark deposits, fees and bags, compared in lower case
    # with spaces significant: prefixes, then substrings.
    excluded_description_prefixes: tuple[str, ...] = ("crv",)
    excluded_description_fragments: tuple[str, ...] = (" fee ", " reusable bag ")
    # Orders with a platform-tender match whose quantity gap is below this limit
    # are settled before the city pass, and below the second limit before the
    # amount pass.
    settle_qty_diff_store: float = 2.0
    settle_qty_diff_merged: float = 1.0

    def __post_init__(self) -> None:
        checks = {
            "pos_grain": ("item", "basket"),
            "window_end": ("min", "max"),
            "sales_gap": ("signed", "absolute"),
            "final_overlap": ("fewest", "most"),
            "line_ratio": ("largest", "nearest_one"),
            "account_match": ("prefix", "suffix"),
        }
        for name, allowed in checks.items():
            if getattr(self, name) not in allowed:
                raise ValueError(f"{name} must be one of {allowed}, not {getattr(self, name)!r}")

    def with_(self, **changes) -> MatchOptions:
        return replace(self, **changes)


DEFAULT = MatchOptions()
CORRECTED = MatchOptions(
    pos_grain="basket",
    window_end="max",
    sales_gap="absolute",
    final_overlap="most",
    line_ratio="nearest_one",
)
