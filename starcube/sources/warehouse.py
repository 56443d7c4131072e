"""The warehouse: the tables of the star schema, in one database of Spark's catalog.

Every table can be read by its name from any session that shares the catalog,
for example ``SELECT * FROM scans.fact_sales``. The names are views. Behind each
lies a stored table with a name of its own, so replacing a table means writing
a new one and moving the view to it, in one step that readers never see half
done. Facts are partitioned by load and year; loading a source again points the
load's partitions to its new files. Files that are no longer read stay where
they are: the library deletes none.

A catalog that outlives the application, such as a Hive metastore, keeps the
warehouse between applications. Spark's in-memory catalog keeps it as long as
the application runs. One load at a time may write to a warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MEASURES = "average_price decimal(10,2), total_volume decimal(10,2)"
#: Every table's columns. ``loads`` numbers what facts came from; ``deliveries`` holds the loaded deliveries of files,
#: whose facts carry their ``delivery_id``.
TABLES: dict[str, str] = {
    "dim_date": "date_id bigint, date date",
    "dim_product": "product_id bigint, plu_code_4046 bigint, plu_code_4225 bigint, plu_code_4770 bigint",
    "dim_type": "type_id bigint, type string",
    "dim_region": "region_id bigint, region string",
    "dim_bags": "bags_id bigint, small_bags bigint, large_bags bigint, xlarge_bags bigint",
    "dim_city": "city_id bigint, city_name string",
    "fact_sales": "sale_id bigint, date_id bigint, product_id bigint, type_id bigint, region_id bigint, bags_id bigint, "
    f"city_id bigint, {MEASURES}, delivery_id bigint, load_id bigint, year int",
    "type_dictionary": "type string, type_encoded int",
    "loads": "load_id bigint, source string",
    "deliveries": "delivery_id bigint, source_file string, delivered_at timestamp",
}
PARTITIONS: dict[str, tuple[str, ...]] = {"fact_sales": ("load_id", "year")}
DIMENSION_TABLES: tuple[str, ...] = ("dim_date", "dim_product", "dim_type", "dim_region", "dim_bags", "dim_city")


def ddl(rows: DataFrame) -> str:
    """The columns of ``rows`` as they stand in a CREATE TABLE statement."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


@dataclass(frozen=True)
class Warehouse:
    """The tables of catalog database ``database``, whose files lie under ``root``."""

    spark: SparkSession
    database: str
    root: str

    def new_folder(self, name: str) -> str:
        """A folder under the warehouse that no one else writes to."""
        return f"{self.root}/{name}-{uuid.uuid4().hex}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        """The current rows of a table, including those that other sessions have added."""
        name = f"{self.database}.{table}"
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def stored(self, table: str) -> str:
        """The name of the stored table behind ``table``."""
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.database}.{table} ('stored')").first()["value"]

    def publish(self, table: str, columns: str, path: str, partitions: Sequence[str] = (), using: str = "parquet",
                options: Mapping[str, str] | None = None, empty: bool = False) -> None:
        """Make the files at ``path`` the content of ``table``, in place of what it held. An ``empty`` folder need not exist."""
        stored = f"{self.database}.{table}_{uuid.uuid4().hex[:12]}"
        by = f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
        how = f"OPTIONS ({', '.join(f'{quoted(k)} = {quoted(v)}' for k, v in options.items())})" if options else ""
        self.spark.sql(f"CREATE TABLE {stored} ({columns}) USING {using} {how} {by} LOCATION {quoted(path)}")
        if partitions and not empty:
            self.spark.sql(f"ALTER TABLE {stored} RECOVER PARTITIONS")
        self.show(table, stored)

    def show(self, table: str, stored: str, where: str = "true") -> None:
        """Let ``table`` be the rows of the stored table ``stored`` that meet a condition, by default all."""
        view = f"{self.database}.{table} TBLPROPERTIES ('stored' = '{stored}')"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {stored} WHERE {where}")

    def replace(self, table: str, rows: DataFrame, partitions: Sequence[str] = ()) -> None:
        """Make ``rows`` the content of ``table``; they may be computed from what it holds now."""
        path = self.new_folder(table)
        # Each task writes its own rows into the partition folders it touches, so no year lands in one task.
        rows.write.partitionBy(*partitions).parquet(path)
        self.publish(table, ddl(rows), path, partitions)

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows to a table without partitions."""
        rows.select(*self.read(table).columns).write.insertInto(self.stored(table))

    def put(self, table: str, rows: DataFrame, owners: Iterable[int]) -> None:
        """Store ``rows`` in place of all partitions whose first key is in ``owners``.

        New partitions appear all at once. Partitions that were there before
        change one by one; if that was stopped, putting the rows again completes it.
        """
        stored = self.stored(table)
        keys = [c.name for c in self.spark.catalog.listColumns(stored) if c.isPartition]
        path = self.new_folder(table)
        rows = rows.select(*self.read(table).columns)
        rows.write.partitionBy(*keys).parquet(path)
        written = self.spark.read.schema(rows.schema).parquet(path).select(*keys).distinct().collect()
        new = {"/".join(f"{k}={r[k]}" for k in keys) for r in written}
        mine = {f"{keys[0]}={owner}" for owner in owners}
        old = {r["partition"] for r in self.spark.sql(f"SHOW PARTITIONS {stored}").collect() if r["partition"].split("/")[0] in mine}
        key = lambda partition: f"PARTITION ({partition.replace('/', ', ')})"
        for partition in sorted(old & new):
            self.spark.sql(f"ALTER TABLE {stored} {key(partition)} SET LOCATION '{path}/{partition}'")
        if old - new:
            self.spark.sql(f"ALTER TABLE {stored} DROP {', '.join(map(key, sorted(old - new)))}")
        if new - old:
            self.spark.sql(f"ALTER TABLE {stored} ADD " + " ".join(f"{key(p)} LOCATION '{path}/{p}'" for p in sorted(new - old)))


def open_warehouse(spark: SparkSession, database: str) -> Warehouse:
    """An existing warehouse."""
    about = {r["info_name"]: r["info_value"] for r in spark.sql(f"DESCRIBE DATABASE {database}").collect()}
    return Warehouse(spark, database, about["Location"].rstrip("/"))


def create_warehouse(spark: SparkSession, database: str, location: str | None = None) -> Warehouse:
    """Create the database and every table that is absent, without rows.

    ``location`` is the folder for a new database's files, by default one under
    ``spark.sql.warehouse.dir``. What exists is left untouched, so this is safe
    to call before every load.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}" + (f" LOCATION '{location}'" if location else ""))
    wh = open_warehouse(spark, database)
    for table, columns in TABLES.items():
        if not wh.exists(table):
            wh.publish(table, columns, wh.new_folder(table), PARTITIONS.get(table, ()), empty=True)
    return wh


def name_tables(wh: Warehouse, database: str = "default") -> list[str]:
    """Make the star schema's tables readable in another database too, by default the one of plain names."""
    names = [*DIMENSION_TABLES, "fact_sales"]
    for table in names:
        wh.spark.sql(f"CREATE OR REPLACE VIEW {database}.{table} AS SELECT * FROM {wh.database}.{table}")
    return names
