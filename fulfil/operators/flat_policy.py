"""Current replenishment policy, which assumes demand varies by a fixed fraction of its planned rate.

The expressions require the ``daily_demand_rate`` and ``lead_days`` columns of ``planning_inputs``.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulfil.functions.numeric import Operand, operand, ratio
from fulfil.operators.replenishment import demand_statistics, lead_times
from fulfil.operators.stock import STOCK_KEY
from fulfil.policy import SAFETY_FACTOR

# Assumed standard deviation of daily demand as a fraction of its rate, and its minimum in units.
DEMAND_STD_RATIO = Decimal("0.3")
MIN_DEMAND_STD = Decimal("0.5")

# Days of planned demand covered by one lot, and the minimum lot size in units.
LOT_DAYS = 20
MIN_LOT_SIZE = 20

# Rates and safety factors have two decimal places, so every term is an integer at this scale.
_FIXED_POINT_SCALE = 100_000


def planning_inputs(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return demand rate and lead time for products whose supplier has a non-negative lead time."""
    return (
        lead_times(products, suppliers)
        .filter(F.col("lead_days") >= 0)
        .select("product_id", "daily_demand_rate", "lead_days")
    )


def assumed_demand_std() -> Column:
    return F.greatest(
        F.col("daily_demand_rate") * F.lit(DEMAND_STD_RATIO), F.lit(MIN_DEMAND_STD)
    )


def lot_size() -> Column:
    return F.greatest(F.col("daily_demand_rate") * LOT_DAYS, F.lit(MIN_LOT_SIZE))


def reorder_point_units(safety_factor: Operand = SAFETY_FACTOR) -> Column:
    """Return the reorder point rounded up to whole units.

    Terms are scaled to integers, which doubles represent exactly, so floating-point error cannot
    round a whole-number reorder point up to the next unit.
    """

    def to_fixed_point(units: Column) -> Column:
        return (units * _FIXED_POINT_SCALE).cast("double")

    lead_time_demand = to_fixed_point(F.col("daily_demand_rate") * F.col("lead_days"))
    safety_stock = to_fixed_point(
        operand(safety_factor) * assumed_demand_std()
    ) * F.sqrt("lead_days")
    return F.ceil((lead_time_demand + safety_stock) / _FIXED_POINT_SCALE)


def safety_stock_gap(
    orders: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compare the policy's safety stock with what observed demand requires, per stock key."""
    std_multiplier = F.sqrt("lead_days") * float(SAFETY_FACTOR)
    policy_safety_stock = assumed_demand_std() * std_multiplier
    required_safety_stock = F.col("deviation") * std_multiplier
    return (
        demand_statistics(orders, STOCK_KEY)
        .join(planning_inputs(products, suppliers), "product_id")
        .select(
            *STOCK_KEY,
            assumed_demand_std().cast("double").alias("flat_std"),
            policy_safety_stock.alias("flat_safety_stock"),
            (
                F.col("daily_demand_rate") * F.col("lead_days") + policy_safety_stock
            ).alias("flat_reorder_point"),
            lot_size().cast("double").alias("lot_size"),
            F.col("deviation").alias("observed_std"),
            "demand_cv",
            required_safety_stock.alias("needed_safety_stock"),
            ratio(policy_safety_stock, required_safety_stock).alias("coverage"),
        )
    )
