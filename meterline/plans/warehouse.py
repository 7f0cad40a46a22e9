"""Ordered warehouse builds: write each model after its inputs, check it, and stop on errors.

Every model has one name and one folder below the warehouse's. A build replaces
what an earlier one left there, once the new content is complete. The checks of a model
run as soon as it is written. If one fails with severity 'error', the models
that depend on the checked one are skipped, directly or through others, and keep the
output of the build before. Warnings are recorded and the build goes on.

The result has one row per model. Failures and severity of every check are stored
beside the models as ``check_results``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from meterline.plans import marts, shop, trip_checks, trips
from meterline.sources.replace import replace_table, stored_table

RESULT = "model string, status string, row_count long"
CHECK_RESULTS = "model string, check_name string, failures long, severity string, status string"


@dataclass
class Build:
    """Runs models and checks in order; ``tables`` holds what can be built on."""

    spark: SparkSession
    folder: str
    tables: dict[str, DataFrame]
    models: list[tuple[str, str, int | None]] = field(default_factory=list)
    checks: list[tuple] = field(default_factory=list)

    def _ready(self, name: str, inputs: tuple[str, ...]) -> bool:
        failed = {model for model, *_, status in self.checks if status == "error"}
        ready = all(i in self.tables and i not in failed for i in inputs)
        if not ready:
            self.models.append((name, "skipped", None))
        return ready

    def model(self, name: str, build: Callable[..., DataFrame], *inputs: str) -> None:
        """Write model ``name`` from the named inputs."""
        if self._ready(name, inputs):
            path = f"{self.folder}/{name}"
            count = replace_table(build(*(self.tables[i] for i in inputs)), path)
            self.tables[name] = stored_table(self.spark, path)
            self.models.append((name, "built", count))

    def view(self, name: str, build: Callable[..., DataFrame], *inputs: str) -> None:
        """Bind model ``name`` to a session view; nothing is stored."""
        if self._ready(name, inputs):
            view = build(*(self.tables[i] for i in inputs))
            view.createOrReplaceTempView(name)
            self.tables[name] = view
            self.models.append((name, "built", view.count()))

    def check(self, target: str, report: Callable[..., DataFrame], *inputs: str) -> None:
        """Run a check report over the named inputs; an error concerns ``target``."""
        if target in self.tables:
            rows = report(*(self.tables[i] for i in inputs)).collect()
            self.checks += [(target, r["check_name"], r["failures"], r["severity"], r["status"]) for r in rows]

    def result(self) -> DataFrame:
        """One row per model; stores the results of the checks."""
        replace_table(self.spark.createDataFrame(self.checks, CHECK_RESULTS), f"{self.folder}/check_results")
        return self.spark.createDataFrame(self.models, RESULT)


def build_taxi_warehouse(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    folder: str,
    ranking_zones: tuple[str, ...] = marts.DEFAULT_RANKING_ZONES,
) -> DataFrame:
    """Staging, dimensions, facts and marts of the trip warehouse, with checks between them."""
    b = Build(spark, folder, dict(raw))
    b.model("zone_dimension", trips.zone_dimension, "taxi_zones")
    b.model("stage_green_trips", trips.stage_green_trips, "green_tripdata")
    b.check("stage_green_trips", trip_checks.green_trip_checks, "stage_green_trips", "taxi_zones")
    b.model("stage_yellow_trips", trips.stage_yellow_trips, "yellow_tripdata")
    b.check("stage_yellow_trips", trip_checks.yellow_trip_checks, "stage_yellow_trips", "taxi_zones")
    b.model("stage_fhv_trips", trips.stage_fhv_trips, "fhv_tripdata")
    b.model("trip_fact", trips.trip_fact, "stage_green_trips", "stage_yellow_trips", "zone_dimension")
    b.model("fhv_trip_fact", trips.fhv_trip_fact, "stage_fhv_trips", "zone_dimension")
    b.model("valid_trips", trips.valid_trips, "trip_fact")
    b.model("recent_trips", trips.recent_trips, "trip_fact")
    b.model("monthly_zone_revenue", marts.monthly_zone_revenue, "trip_fact")
    b.check("monthly_zone_revenue", trip_checks.revenue_mart_checks, "monthly_zone_revenue")
    b.model("quarterly_revenue_growth", marts.quarterly_revenue_growth, "trip_fact")
    b.model("monthly_fare_percentiles", marts.monthly_fare_percentiles, "stage_green_trips", "stage_yellow_trips")

    def ranking(fact: DataFrame) -> DataFrame:
        return marts.fhv_travel_time_ranking(fact, zones=ranking_zones)

    b.model("fhv_travel_time_ranking", ranking, "fhv_trip_fact")
    return b.result()


def build_shop_warehouse(spark: SparkSession, raw: dict[str, DataFrame], folder: str) -> DataFrame:
    """Shop staging views, then the source checks, then both marts unless a check errs."""
    b = Build(spark, folder, dict(raw))
    b.view("stage_shop_customers", shop.stage_customers, "shop_customers")
    b.view("stage_shop_orders", shop.stage_orders, "shop_orders")
    b.view("stage_shop_payments", shop.stage_payments, "shop_payments")
    b.check("stage_shop_orders", shop.shop_source_checks, "shop_customers", "shop_orders", "shop_payments")
    b.model("order_fact", shop.order_fact, "stage_shop_orders", "stage_shop_payments")
    b.model(
        "customer_dimension", shop.customer_dimension, "stage_shop_customers", "stage_shop_orders", "order_fact"
    )
    return b.result()
