"""The house-price recipe: every housing column name used by the jobs lives here.

The operators take column names as arguments and work on any table; this
module binds them to the sale-record schema.
"""

from __future__ import annotations

DEFAULT_PROCESS_DATE = "2024-09-15"
SPLIT_SEED = 42
TEST_FRACTION = 0.2

KEY = "sale_id"
LABEL = "sale_price"
ARRIVAL = "ingested_at"
YEAR_BUILT = "year_built"
NEIGHBORHOOD = "neighborhood"
HOUSE_STYLE = "house_style"

# Rows lacking any of these are dropped by the cleaning job.
REQUIRED_NON_NULL = ["garage_cars", "garage_area", "total_bsmt_sf"]

# Columns the model needs from a delivered record, with their expected types.
REQUIRED_INPUTS = {
    "lot_frontage": "int",
    "lot_area": "int",
    "neighborhood": "string",
    "house_style": "string",
    "overall_qual": "int",
    "year_built": "int",
    "year_remod_add": "int",
    "total_bsmt_sf": "int",
    "gr_liv_area": "int",
    "full_bath": "int",
    "fireplaces": "int",
    "garage_cars": "int",
    "garage_area": "int",
    "sale_price": "int",
}

# Derived columns.
TOTAL_SF = "TotalSF"
TOTAL_SF_TERMS = ["gr_liv_area", "total_bsmt_sf", "garage_area"]
PRICE_PER_SF = "PricePerSF"
QUAL_LIV_AREA = "Qual_LivArea"
QUAL_LIV_AREA_TERMS = ("overall_qual", "gr_liv_area")
LIVING_AREA_POLY = "GrLivAreaPoly"
LIVING_AREA = "gr_liv_area"
AGE = "Age"

# Nulls in these are filled with the column's exact lower median.
MEDIAN_FILLED = ["lot_frontage", "full_bath", PRICE_PER_SF]

CATEGORY_INDEXES = {NEIGHBORHOOD: "Neighborhood_Index", HOUSE_STYLE: "HouseStyle_Index"}

# The model's feature list, in slot order; GrLivAreaPoly fills two slots.
FEATURE_SET_ONE = [
    "overall_qual",
    "gr_liv_area",
    "garage_cars",
    "garage_area",
    "total_bsmt_sf",
    "year_built",
    "year_remod_add",
    TOTAL_SF,
    PRICE_PER_SF,
    QUAL_LIV_AREA,
    LIVING_AREA_POLY,
    "lot_area",
    "full_bath",
    AGE,
    "lot_frontage",
    "fireplaces",
    "Neighborhood_Index",
    "HouseStyle_Index",
]

# PricePerSF is derived from the label, so a model that must score unsold
# houses uses the list without it.
NO_LEAK = [f for f in FEATURE_SET_ONE if f != PRICE_PER_SF]

FEATURE_SETS = {"feature_set_one": FEATURE_SET_ONE, "no_leak": NO_LEAK}

REGRESSORS = (
    "LinearRegression",
    "DecisionTreeRegressor",
    "RandomForestRegressor",
    "GBTRegressor",
)


def slot_names(features: list[str]) -> list[str]:
    """Name of each vector slot: the polynomial column fills two slots."""
    out = []
    for f in features:
        if f == LIVING_AREA_POLY:
            out.extend([LIVING_AREA, f"{LIVING_AREA}^2"])
        else:
            out.append(f)
    return out


def feature_set(name: str) -> list[str]:
    """The named feature list; an unknown name raises ``ValueError``."""
    if name not in FEATURE_SETS:
        raise ValueError(f"unknown feature set {name!r}; known: {sorted(FEATURE_SETS)}")
    return list(FEATURE_SETS[name])
