"""Business rules and planning assumptions that cannot be derived from the orders."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

UNKNOWN = "Unknown"
ROLLUP_LABEL = "ALL"

# Order statuses that count as delivered and as undelivered.
DELIVERED_STATUSES = ("Delivered", "Returned")
UNDELIVERED_STATUSES = ("Cancelled", "Backordered", "In Transit")

# Last day of the reporting window; later delivery dates are planned rather than actual.
REPORTING_CUTOFF = date(2025, 12, 31)

FILL_RATE_TARGET = Decimal("0.90")
FORECAST_MONTHS = 3
HOLDOUT_MONTHS = 3

# Maximum cumulative revenue share for classes A and B; all remaining products are class C.
ABC_LIMITS = (Decimal("0.70"), Decimal("0.90"))

# Columns checked for outliers, and the interquartile range (IQR) multiplier that sets the bounds.
OUTLIER_COLUMNS = ("selling_price", "procurement_cost", "shipping_cost", "distance_km")
OUTLIER_IQR_MULTIPLIER = Decimal("1.5")

# Per transportation mode: order-to-delivery SLA in days, freight rate per kg per km,
# transit speed in km per day, and a typical carrier's on-time rate.
SLA_DAYS = {"Air": 3, "Road": 6, "Rail": 5, "Sea": 9}
FREIGHT_RATES = {
    "Road": Decimal("0.028"),
    "Rail": Decimal("0.015"),
    "Air": Decimal("0.090"),
    "Sea": Decimal("0.010"),
}
KM_PER_DAY = {"Road": 450, "Rail": 600, "Air": 3000, "Sea": 350}
MODE_RELIABILITY = {
    "Road": Decimal("0.90"),
    "Rail": Decimal("0.85"),
    "Air": Decimal("0.96"),
    "Sea": Decimal("0.80"),
}
HANDLING_FEE = 35
RELIABILITY_RANGE = (Decimal("0.5"), Decimal("0.99"))

# Shipping distance limits in km. Fast-moving, low-value categories are distributed regionally.
SAME_REGION_KM = (20, 300)
REGIONAL_CATEGORIES = ("Grocery", "Beauty & Personal Care")
MAX_REGIONAL_DISTANCE_KM = 1200
MAX_DISTANCE_KM = 3500

# Categories with higher return rates than supplier defect rates alone explain.
RETURN_PRONE_CATEGORIES = ("Apparel", "Electronics")
RETURN_PRONE_RISK_UPLIFT = Decimal("0.02")
MAX_RETURN_RISK = Decimal("0.25")

# Z-score for a 95% service level.
SAFETY_FACTOR = Decimal("1.65")


@dataclass(frozen=True)
class OrderingAssumptions:
    """Economic order quantity (EOQ) inputs supplied by Finance and Operations."""

    cost_per_purchase_order: Decimal = Decimal("500")
    yearly_holding_rate: Decimal = Decimal("0.20")
    safety_factor: Decimal = SAFETY_FACTOR
    history_years: Decimal = Decimal("2")


DEFAULT_ORDERING_ASSUMPTIONS = OrderingAssumptions()
