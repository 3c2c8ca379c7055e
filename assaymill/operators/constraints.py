"""Not-null, maximum length and primary key constraints, which Parquet does not enforce."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    when,
)

from assaymill.errors import VerificationError
from assaymill.functions.numeric import any_of
from assaymill.operators.columns import struct_array
from assaymill.operators.joins import Lookup


class _Rule(NamedTuple):
    column: str
    name: str
    is_broken: Column
    observed: Column


@dataclass(frozen=True)
class Constraints:
    """A table's declared constraints. Widths count Unicode code points, including whitespace."""

    primary_key: str
    not_null: tuple[str, ...]
    widths: Mapping[str, int]

    def are_met(self) -> Column:
        """Return whether a row satisfies all row-level constraints. The result is never null."""
        return ~coalesce(
            any_of(rule.is_broken for rule in self._row_rules()), lit(False)
        )

    def rejects(self, df: DataFrame) -> DataFrame:
        """The rows that do not, with a ``reason`` such as ``name:not_null,target:too_long``."""
        return df.filter(~self.are_met()).withColumn("reason", self.reason())

    def reason(self) -> Column:
        """Return a row's violated constraints as a comma-separated string, empty if none."""
        reasons = [when(r.is_broken, f"{r.column}:{r.name}") for r in self._row_rules()]
        return concat_ws(",", *reasons)

    def violations(self, df: DataFrame, id_col: str) -> DataFrame:
        """Return one row (id_col, column_name, rule, primary key, observed) per violation.

        Rows with the same ``id_col`` are duplicates and count once. ``observed`` is the length of a
        string that is too long, or the number of rows that share a key.
        """
        key = self.primary_key
        rules = struct_array(
            ("column_name", "rule", "is_broken", "observed"), self._row_rules()
        )
        row_violations = (
            df.filter(~self.are_met())
            .select(id_col, key, inline(rules))
            .filter("is_broken")
            .select(id_col, "column_name", "rule", key, "observed")
            .distinct()
        )
        non_null_keys = df.filter(isnotnull(key)).select(id_col, key).distinct()
        key_counts = non_null_keys.groupBy(key).agg(count("*").alias("observed"))
        duplicate_keys = (
            Lookup.of(key_counts.filter(col("observed") > 1))
            .attach(non_null_keys, [key], id_col, sample_from=df)
            .withColumns({"column_name": lit(key), "rule": lit("duplicate_key")})
        )
        return row_violations.unionByName(duplicate_keys)

    def check_primary_key(self, df: DataFrame) -> int:
        """Raise if any primary key is null or duplicated; otherwise return the row count."""
        key = self.primary_key
        key_counts = df.groupBy(key).count()
        is_invalid = isnull(key) | (col("count") > 1)
        n_rows, n_invalid = key_counts.agg(F.sum("count"), count_if(is_invalid)).first()
        if n_invalid:
            example = key_counts.filter(is_invalid).orderBy(key).first()
            raise VerificationError(
                f"{key} {example[key]!r} occurs in {example['count']} row(s)"
            )
        return n_rows or 0

    def _row_rules(self) -> list[_Rule]:
        null_long = lit(None).cast("long")
        rules = [
            _Rule(column, "not_null", isnull(column), null_long)
            for column in self.not_null
        ]
        for column, max_length in self.widths.items():
            length = F.length(column).cast("long")
            # Check the byte length first: it needs no character scan and rarely exceeds the limit.
            is_too_long = (octet_length(column) > max_length) & (length > max_length)
            rules.append(_Rule(column, "too_long", is_too_long, length))
        return rules
