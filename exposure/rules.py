"""Business rules of the rate sheet: labels, code tables and opt-outs.

Every label the report matches on lives here, in one frozen dataclass, so a
team can change a label (or run a variant of the sheet) without touching the
plans.  The defaults reproduce the finance rate sheet.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Occupancy class codes and their labels (code 100 means "use the custom text").
OCCUPANCY_LABELS = {
    1: "Single Family Home",
    2: "Co-Op/Condo",
    3: "Museum",
    4: "Exhibition Space",
    5: "Fine Arts Storage",
    6: "Warehouse",
    7: "Gallery",
    8: "Office",
    9: "Retail",
    10: "Wholesale",
}

# Construction class codes and their labels (code 100 means "use the custom text").
CONSTRUCTION_LABELS = {
    1: "Frame",
    2: "Joisted Masonry",
    3: "Noncombustible",
    4: "Masonry Noncombustible",
    5: "Modified Fire Resistive",
    6: "Fire Resistive",
}

# The class code whose label is the building's own custom description.
CUSTOM_CLASS_CODE = 100

# Policy-number prefixes that mark personal-lines terrorism cover.
PERSONAL_TERROR_PREFIXES = ("BFAJ", "BFPC", "BJBP", "BAPS")

# Code sets of the lookup table.
DIVISION_SET = "division"
PROPERTY_DEFINITION_SET = "property_definition"
LIMIT_DEFINITION_SET = "limit_definition"
UNDERWRITER_SET = "underwriter"


@dataclass(frozen=True)
class Rules:
    """Labels and switches of the rate sheet.

    Labels are compared lower-cased with trailing spaces removed, so the
    values below may be written in any case.
    """

    currency: str = "USD"
    ledger_source: str = "bus"
    premium_type: str = "premium"
    deduction_type: str = "add_ded"

    # Attribute names (location_properties definitions).
    contents_attribute: str = "Value at Risk"
    eq_limit_attribute: str = "Earthquake Limit (per location)"
    ws_limit_attribute: str = "Windstorm Limit (per location)"
    flood_limit_attribute: str = "Flood Limit (per location)"

    # Kinds of limit (limit_definition descriptions).
    policy_limit_kind: str = "Policy Limit"
    flood_limit_kind: str = "Flood"
    tria_kind: str = "TRIA"
    terrorism_kind: str = "Terrorism"

    # The limit row's own description that marks a layer for the share.
    share_limit_description: str = "Policy Limit"

    # Deductible labels.
    policy_deductible_labels: tuple[str, ...] = ("Policy Deductible",)
    flood_deductible_labels: tuple[str, ...] = ("Flood",)
    eq_deductible_labels: tuple[str, ...] = ("Earthquake", "California Earthquake")
    ws_deductible_labels: tuple[str, ...] = ("Windstorm", "Florida Windstorm")

    # Products left off the sheet, and the product whose contents fall back
    # to the policy limit.
    excluded_products: tuple[str, ...] = ("specie",)
    contents_fallback_product: str = "jewelers block"

    personal_terror_prefixes: tuple[str, ...] = PERSONAL_TERROR_PREFIXES
    occupancy_labels: dict = field(default_factory=lambda: dict(OCCUPANCY_LABELS))
    construction_labels: dict = field(default_factory=lambda: dict(CONSTRUCTION_LABELS))
    occupancy_width: int = 30

    # Switches.  Contents, EQ and WS limits take the greatest value as text
    # unless numeric_max is set.  A policy without deductions has a null net
    # premium unless missing_deduction_as_zero is set.  Attribute text that
    # is not a number becomes null unless bad_number_fails is set, in which
    # case the query fails on it.
    numeric_max: bool = False
    missing_deduction_as_zero: bool = False
    bad_number_fails: bool = False

    def __hash__(self) -> int:
        return hash(tuple(sorted((k, str(v)) for k, v in self.__dict__.items())))


DEFAULT_RULES = Rules()
