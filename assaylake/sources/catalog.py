"""External catalog tables, stored at explicit paths and never in a local warehouse directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from assaylake.sources.names import is_table_name, get_table_location
from assaylake.sources.versioned import Version, VersionedTable


@dataclass(frozen=True)
class NamedTable:
    """A catalog table that points to the latest version of the versioned table at ``location``."""

    spark: SparkSession
    name: str
    location: str

    def __post_init__(self) -> None:
        _validate_table_name(self.name)

    @classmethod
    def existing(cls, spark: SparkSession, name: str) -> "NamedTable":
        """Look up the table ``name`` in the catalog to access its history and versions."""
        _validate_table_name(name)
        location, _, _ = get_table_location(spark, name).rpartition("/data/")
        if not location or not VersionedTable(spark, location).n_versions():
            raise ValueError(f"{name} is not a versioned table")
        return cls(spark, name, location)

    @property
    def versions(self) -> VersionedTable:
        return VersionedTable(self.spark, self.location, name=self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def overwrite(self, df: DataFrame, source: Version | None = None) -> Version:
        """Write a new version, then update the catalog. Readers see the old version until then."""
        return self.versions.overwrite(df, source)

    def create_if_absent(self, df: DataFrame) -> bool:
        """Create the table from ``df`` if it does not exist, and return whether it was created.

        Data at ``location`` with no catalog entry counts as an existing table and is re-registered.
        """
        if self.spark.catalog.tableExists(self.name):
            return False
        table = self.versions
        is_new = not table.n_versions()
        if is_new or not table.version().whole:
            table.overwrite(df if is_new else table.read())
        else:
            table.show(table.version(), self.name)
        return is_new


def _validate_table_name(name: str) -> None:
    if not is_table_name(name):
        raise ValueError(f"not a table name: {name!r}")
