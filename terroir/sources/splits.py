"""Plan partition predicates for parallel JDBC reads.

Fixed strides between a key's minimum and maximum produce skewed partitions and do not work for strings. Instead, each
boundary is found by querying the key at a fixed row offset from the previous one. With an index on the key, this scans
the index once and returns one value per task. Boundaries follow the database's sort order, so any collation works.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
)

_EXACT_TYPES = (IntegralType, DecimalType, StringType, DateType)


def can_split_by(column: StructField) -> bool:
    """Return whether a column's values are comparable and can be written as SQL literals without rounding."""
    return isinstance(
        column.dataType, _EXACT_TYPES
    ) and "LOB" not in column.metadata.get("jdbcClientType", "")


@dataclass(frozen=True)
class SplitPlanner:
    """Plans partitions for `table`. `run` executes a database query, and `literal` formats a value in its SQL dialect."""

    table: str
    rows_per_task: int
    run: Callable[[str], DataFrame]
    literal: Callable[[object], str]

    def conditions(
        self, keys: Sequence[str], base_filter: str = "1 = 1"
    ) -> Iterator[str]:
        """Yield disjoint predicates covering all rows that match `base_filter`, including later inserts and null keys.

        Each matches at most `rows_per_task` rows, unless more than that share the same values for all `keys`. Skewed
        values and nulls in one key are split further by the next key.
        """
        if (
            not keys
            or self._key_after_one_task("1", base_filter, ordered=False) is None
        ):
            yield base_filter
            return
        key, *remaining_keys = keys
        yield from self.conditions(remaining_keys, f"{base_filter} AND {key} IS NULL")
        remaining_filter = f"{base_filter} AND {key} IS NOT NULL"
        lower_bound = None
        while (boundary := self._key_after_one_task(key, remaining_filter)) is not None:
            if boundary == lower_bound:
                yield from self.conditions(
                    remaining_keys, f"{base_filter} AND {key} = {boundary}"
                )
                remaining_filter = f"{base_filter} AND {key} > {boundary}"
            else:
                yield f"{remaining_filter} AND {key} < {boundary}"
                remaining_filter = f"{base_filter} AND {key} >= {boundary}"
                lower_bound = boundary
        yield remaining_filter

    def _key_after_one_task(
        self, key: str, predicate: str, ordered: bool = True
    ) -> str | None:
        query = f"SELECT {key} AS cut FROM {self.table} WHERE {predicate}" + (
            f" ORDER BY {key}" if ordered else ""
        )
        rows = self.run(
            f"{query} OFFSET {self.rows_per_task} ROWS FETCH FIRST 1 ROWS ONLY"
        ).collect()
        if not rows:
            return None
        value = rows[0][0]
        return self.literal(value.isoformat() if isinstance(value, date) else value)
