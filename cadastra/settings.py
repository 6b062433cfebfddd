"""Run thresholds of the property-sale pipeline.

Every job takes a ``Settings`` (defaults below) so a run is reproducible and its
configuration can be fingerprinted (see ``config_hash``).
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass, field

# Sale natures kept by the cleaning: ordinary sale and off-plan (new-build) sale.
NATURE_SALE = "Vente"
NATURE_NEW_BUILD = "Vente en l'état futur d'achèvement"

# The eight départements of the Paris region covered by the data.
REGION_DEPARTEMENTS = ("75", "77", "78", "91", "92", "93", "94", "95")

# First year published by the open sales register.
FIRST_VINTAGE = 2014

# Dwelling type codes of the sales register: 1 house, 2 flat.
TYPE_HOUSE = "1"
TYPE_FLAT = "2"


@dataclass(frozen=True)
class Settings:
    """Thresholds of the cleaning, gold and model steps."""

    natures: tuple[str, ...] = (NATURE_SALE, NATURE_NEW_BUILD)
    dwelling_types: tuple[str, ...] = (TYPE_HOUSE, TYPE_FLAT)
    departements: tuple[str, ...] = REGION_DEPARTEMENTS
    vintages: tuple[int, ...] = (2021, 2022, 2023, 2024, 2025)
    min_surface: float = 9.0
    min_m2_per_room: float = 8.0
    lat_bounds: tuple[float, float] = (41.0, 51.5)
    lon_bounds: tuple[float, float] = (-5.5, 9.8)
    max_centroid_gap_deg: float = 1.5
    prix_m2_bounds: tuple[float, float] = (300.0, 30000.0)
    outlier_ratio: tuple[float, float] = (0.25, 4.0)
    min_zone_sales_for_median: int = 20
    trailing_months: int = 12
    min_commune_sales_reference: int = 5
    building_window_months: int = 24
    resale_surface_tolerance: float = 0.10
    model_ratio_bounds: tuple[float, float] = (0.40, 2.50)
    year_weights: dict = field(
        default_factory=lambda: {2021: 0.55, 2022: 0.65, 2023: 0.90, 2024: 1.15, 2025: 1.30}
    )
    certificate_surface_tolerance: float = 0.10
    certificate_zone_min: int = 30
    tract_min_households: int = 50

    def validate(self, current_year: int | None = None) -> "Settings":
        """Fail fast on a scope outside the covered region or impossible vintages."""
        import datetime

        year = current_year or datetime.date.today().year
        unknown = sorted(set(self.departements) - set(REGION_DEPARTEMENTS))
        if unknown:
            raise ValueError(f"départements outside the covered region: {unknown}")
        if not all(len(d) == 2 and d.isdigit() for d in self.departements):
            raise ValueError("a département code is two digits")
        if not self.vintages or not all(isinstance(v, int) and FIRST_VINTAGE <= v <= year for v in self.vintages):
            raise ValueError(f"vintages must be integers between {FIRST_VINTAGE} and {year}")
        return self

    def as_json(self) -> str:
        def norm(v):
            if isinstance(v, dict):
                return {str(k): norm(x) for k, x in sorted(v.items())}
            if isinstance(v, (tuple, list)):
                return [norm(x) for x in v]
            return v

        return json.dumps(norm(asdict(self)), sort_keys=True, ensure_ascii=False)

    def config_hash(self) -> str:
        """SHA-256 of the thresholds: changes exactly when a threshold changes."""
        return hashlib.sha256(self.as_json().encode("utf-8")).hexdigest()


DEFAULT = Settings()
