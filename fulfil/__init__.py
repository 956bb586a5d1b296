"""Order-fulfilment analytics on Spark: cleaning, KPIs, inventory policy and forecasting."""

__version__ = "0.1.0"
