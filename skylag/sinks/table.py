"""Definitions of result tables and the changes that jobs apply to them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.operators.merges import Merge


class WriteMode(Enum):
    """How a change affects a table's existing rows."""

    ADD = auto()
    REPLACE = auto()
    REPLACE_PARTITIONS = auto()


@dataclass(frozen=True)
class Table:
    """A result table definition.

    Files are sorted by `key`, so a lookup skips the row groups of other keys. Added rows are
    appended, or upserted by key if the table has a `merge`. A table with a `partition` column has
    one folder per value. If `derived_by` is set, the partition column is not part of the schema and
    is computed from the key using that SQL expression.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    merge: Merge | None = None
    partition: str | None = None
    derived_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def file_order(self) -> tuple[str, ...]:
        return (self.partition, *self.key) if self.partition else self.key

    def widened(self, other: Table) -> Table:
        """Return a copy of this table with its schema extended by the columns of `other`."""
        return replace(
            self,
            schema=", ".join(
                f"{name} {dtype}" for name, dtype in (self.types | other.types).items()
            ),
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. `limit(0)` lets Catalyst eliminate joins against it."""
        return spark.createDataFrame([], self.schema).limit(0)

    def typed(self, rows: DataFrame) -> DataFrame:
        """Select only the schema's columns and cast them to their declared types."""
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.types.items()
            )
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Cast rows to the schema, merging them by key if the table has a `merge`."""
        return self.typed(
            self.merge(self.typed(rows), self.key) if self.merge else rows
        )

    def with_partition(self, rows: DataFrame) -> DataFrame:
        """Add the derived partition column, if any, to rows already cast to the schema."""
        return (
            rows.withColumn(self.partition, F.expr(f"string({self.derived_by})"))
            if self.derived_by
            else rows
        )

    def add(self, rows: DataFrame) -> Change:
        """Return a change that appends the rows, or upserts them if the table has a `merge`."""
        return Change(self, WriteMode.ADD, self.conform(rows))

    def add_merged(self, rows: DataFrame) -> Change:
        """Like `add`, but skip the merge shuffle. `rows` must already be unique by key."""
        return Change(self, WriteMode.ADD, self.typed(rows))

    def replace(self, rows: DataFrame) -> Change:
        """Return a change that overwrites the whole table with `rows`."""
        return Change(self, WriteMode.REPLACE, self.conform(rows))

    def replace_partitions(self, rows: DataFrame) -> Change:
        """Return a change that overwrites the partitions present in `rows`, leaving the others' files untouched."""
        return Change(self, WriteMode.REPLACE_PARTITIONS, self.conform(rows))


@dataclass(frozen=True)
class Change:
    """A pending write to a table, invisible to readers until a store commits it.

    Once the change is staged, `folders` maps each folder containing its rows to its size in bytes.
    """

    table: Table
    action: WriteMode
    rows: DataFrame
    folders: Mapping[str, int] | None = None

    def split_off(self, value: str) -> tuple[Change, DataFrame]:
        """Return a copy of this staged change without the given partition, along with that partition's rows."""
        column = self.table.partition
        folders = {
            name: size
            for name, size in self.folders.items()
            if not name.endswith(f"/{column}={value}")
        }
        in_partition = self.rows[column] == value
        return replace(
            self, rows=self.rows.filter(~in_partition), folders=folders
        ), self.rows.filter(in_partition)
