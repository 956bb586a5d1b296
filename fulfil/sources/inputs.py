"""Access to the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from fulfil.sources import schemas
from fulfil.sources.extracts import read_titled_csv
from fulfil.sources.files import materialize, read_table
from fulfil.sources.storage import Location


class Inputs:
    """Tables stored as ``<name>.parquet`` or ``<name>.csv``, each a file or a folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.folder = Location(spark, str(data_dir))
        self._opened: dict[str, DataFrame] = {}

    def location(self, name: str) -> Location:
        for extension in ("parquet", "csv"):
            if (candidate := self.folder / f"{name}.{extension}").exists():
                return candidate
        raise FileNotFoundError(
            f"{self.folder.path} has neither {name}.parquet nor {name}.csv"
        )

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            source = self.location(name)
            read_fn = read_titled_csv if source.name.endswith(".csv") else read_table
            self._opened[name] = read_fn(source, schemas.INPUT_TABLES[name])
        return self._opened[name]

    def staged(self, name: str) -> DataFrame:
        """Return a table for repeated reads, staging CSV as Parquet so it is parsed only once."""
        df = self.table(name)
        return (
            materialize(df, name) if self.location(name).name.endswith(".csv") else df
        )

    @property
    def orders(self) -> DataFrame:
        return self.table("raw_orders")

    @property
    def updates(self) -> DataFrame:
        return self.table("order_updates")

    @property
    def products(self) -> DataFrame:
        return self.table("dim_products")

    @property
    def customers(self) -> DataFrame:
        return self.table("dim_customers")

    @property
    def warehouses(self) -> DataFrame:
        return self.table("dim_warehouses")

    @property
    def suppliers(self) -> DataFrame:
        return self.table("dim_suppliers")

    @property
    def carriers(self) -> DataFrame:
        return self.table("dim_carriers")

    @property
    def dimensions(self) -> dict[str, DataFrame]:
        """The four dimension tables of the star schema, keyed by name."""
        return {name: self.table(name) for name in schemas.DIMENSION_KEYS}
