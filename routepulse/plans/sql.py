"""Ad hoc SQL queries over the staged and gold tables."""

from pyspark.sql import DataFrame

from routepulse.plans.status import read_latest_gold_hour
from routepulse.sources.warehouse import Warehouse


def register_views(positions: DataFrame, routes: DataFrame, gold: DataFrame) -> None:
    """Register the DataFrames as the temporary views ``positions``, ``routes`` and ``gold``."""
    for name, df in {"positions": positions, "routes": routes, "gold": gold}.items():
        df.createOrReplaceTempView(name)


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Execute ``statement`` with the stored tables available as the views ``positions``, ``routes`` and ``gold``.

    The ``latest_hour`` view holds the latest hour of gold rows; its cost does not grow with the table history.
    """
    read_latest_gold_hour(warehouse).createOrReplaceTempView("latest_hour")
    register_views(
        warehouse.positions.read(),
        warehouse.routes.read(),
        warehouse.performance.read(),
    )
    return warehouse.spark.sql(statement)
