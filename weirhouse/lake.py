"""The standard data lake layout: four zones under one root folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

from weirhouse.sources.zones import Namespace, RawZone, Zone

NAMESPACES = ("staging", "warehouse", "quality")


class Lake:
    """The zones under `root`. Each zone except raw is also a catalog database named PREFIX_ZONE."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "shop") -> None:
        self.spark = spark
        self.root = root
        self.prefix = prefix

    @cached_property
    def raw(self) -> RawZone:
        """The latest readable export of each table, typed but not yet validated."""
        return RawZone(self.spark, f"{self.root}/raw")

    @cached_property
    def staging(self) -> Namespace:
        """The latest version of each audited table that passed validation."""
        return Namespace(self.spark, f"{self.prefix}_staging", f"{self.root}/staging")

    @cached_property
    def warehouse(self) -> Namespace:
        """The data marts built from staging."""
        return Namespace(
            self.spark, f"{self.prefix}_warehouse", f"{self.root}/warehouse"
        )

    @cached_property
    def quality(self) -> Namespace:
        """The history of data quality check results and its summary report."""
        return Namespace(self.spark, f"{self.prefix}_quality", f"{self.root}/quality")

    def unused_folders(self) -> list[str]:
        """List the folders a retention job can expire once no job or query is still using them."""
        zones = self.raw, *(
            Zone(self.spark, f"{self.root}/{name}") for name in NAMESPACES
        )
        tables = (zone.table(name) for zone in zones for name in zone.table_names())
        return [folder for table in tables for folder in table.unused_folders()]
