"""The bridge inventory configuration of the generic operators.

Column lists, lookups, score terms and the currency factor are data here, so
the same operators serve another asset inventory with another spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Source columns the silver layer leaves out (positions are noisy or free text).
SILVER_DROPPED = ("latitude", "longitude", "location")

# Text measures that silver types as lenient integers, zero-filled.
INTEGER_MEASURES = (
    "historic_code",
    "material_code",
    "inspection_months",
    "cost",
    "year_built",
    "maintenance_year",
    "lanes",
    "daily_traffic",
    "future_traffic",
    "traffic_year",
    "truck_traffic",
    "design_code",
    "spans",
    "operating_rating",
    "inventory_rating",
    "structural_eval",
    "superstructure",
    "substructure",
)

# Improvement cost is in thousands of dollars; 5500 converts it to local currency units.
COST_FACTOR = 5500

# Risk index: historic status code plus the restriction, material and fracture weights.
RISK_TERMS = ("historic_code", "restriction_weight", "material_weight", "fracture_weight")


@dataclass(frozen=True)
class LookupSpec:
    table: str
    fact_key: str
    columns: dict[str, str] = field(default_factory=dict)


# Code tables joined into gold, in join order, with the columns each adds.
GOLD_LOOKUPS = {
    "owner": LookupSpec("owner_codes", "owner_code", {"name": "owner_name"}),
    "historic": LookupSpec("historic_codes", "historic_code", {"name": "historic_name"}),
    "fracture": LookupSpec("fracture_codes", "fracture_code", {"weight": "fracture_weight"}),
    "material": LookupSpec("material_codes", "material_code", {"name": "material_name", "weight": "material_weight"}),
    "restriction": LookupSpec("restriction_codes", "restriction_code", {"weight": "restriction_weight"}),
}

STATE_LOOKUP = LookupSpec("state_codes", "state_code", {"name": "state_name"})

CODE_TABLES = (
    "owner_codes",
    "historic_codes",
    "fracture_codes",
    "material_codes",
    "restriction_codes",
    "state_codes",
)

INVENTORY = "bridge_inventory"
KEY = "bridge_id"
EVENT_TIME = "submitted_at"
ARRIVAL_TIME = "received_at"

# Declared columns of the code files that gold joins.
CODE_SCHEMAS = {
    "owner_codes": "code int, name string",
    "historic_codes": "code int, name string",
    "fracture_codes": "code string, weight int",
    "material_codes": "code int, name string, weight int",
    "restriction_codes": "code string, weight int",
}
