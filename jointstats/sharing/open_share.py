"""Open shares, which give a trusted partner unrestricted read access to a whole dataset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from jointstats.operators.rows import PREVIEW_ROWS, preview, quote_identifier


class OpenShare:
    """Read-only, zero-copy access to the owner's tables for any query. Results may be exported."""

    def __init__(self, name: str, tables: Mapping[str, DataFrame]) -> None:
        self.name = name
        self._tables = tables

    @property
    def table_names(self) -> list[str]:
        """The sorted names of the shared tables."""
        return sorted(self._tables)

    def table(self, name: str) -> DataFrame:
        """Return a shared table as a projection, since a view over a bare scan accepts inserts."""
        if name not in self.table_names:
            raise KeyError(f"{self.name} shares only {self.table_names}")
        return self._tables[name].select("*")

    def preview(
        self, name: str, order: Sequence[str] = (), num_rows: int = PREVIEW_ROWS
    ) -> DataFrame:
        """Return the first rows of a table. The result is deterministic if `order` is given."""
        return preview(self.table(name), order, num_rows)

    def register(self) -> None:
        """Register each table as the temporary view `<share>_<table>` for SQL access."""
        for name in self.table_names:
            self.table(name).createOrReplaceTempView(
                quote_identifier(f"{self.name}_{name}")
            )
