"""Data quality check types. Each check can count its failures and return the failing rows."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.expressions import key_hash, literal, named, is_in
from lanewise.operators.joins import fits_broadcast, join_null_safe, lookup_join
from lanewise.operators.lineage import materialize

Tables = Mapping[str, DataFrame]


class Check(ABC):
    """Base class for a check on one table. ``tables`` provides any referenced tables by name."""

    def __init__(self, name: str, column: str | None = None):
        self.name, self.column = name, column

    @abstractmethod
    def offenders(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        """Return the rows that fail the check."""

    @abstractmethod
    def tally(
        self, df: DataFrame, tables: Tables, by: Sequence[str]
    ) -> tuple[DataFrame, str]:
        """Return a DataFrame with the ``by`` columns and the SQL aggregate that counts its failures."""


class Rule(Check):
    """Row-level check that fails where the ``broken`` predicate is true; a null result passes."""

    def __init__(self, name: str, broken: str, column: str | None = None):
        super().__init__(name, column)
        self.broken = broken

    def offenders(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        return df.filter(self.broken)

    def tally(
        self, df: DataFrame, tables: Tables, by: Sequence[str]
    ) -> tuple[DataFrame, str]:
        return df, f"count_if({self.broken})"


class NotNull(Rule):
    """Fails for every row where the column is null."""

    def __init__(self, column: str, name: str = "not_null"):
        super().__init__(name, f"{column} IS NULL", column)


class AcceptedValues(Rule):
    """Fails once per distinct value outside the accepted set; nulls pass."""

    def __init__(self, column: str, values: Sequence[str]):
        super().__init__("accepted_values", f"NOT {is_in(column, values)}", column)

    def tally(
        self, df: DataFrame, tables: Tables, by: Sequence[str]
    ) -> tuple[DataFrame, str]:
        return self.offenders(df).select(*by, self.column).distinct(), "count(*)"


class Unique(Check):
    """Fails once per duplicated key.

    Nulls are ignored in a single-column key but compared as values in a composite key.
    """

    def __init__(self, *key: str):
        super().__init__("unique", key[0] if len(key) == 1 else None)
        self.key = key

    def _repeated(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        keyed_rows = df.filter(f"{self.column} IS NOT NULL") if self.column else df
        key_counts = keyed_rows.groupBy(*dict.fromkeys([*self.key, *by])).agg(
            *named(_n="count(*)")
        )
        return key_counts.filter("_n > 1")

    def offenders(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        return join_null_safe(df, self._repeated(df), self.key, "left_semi")

    def tally(
        self, df: DataFrame, tables: Tables, by: Sequence[str]
    ) -> tuple[DataFrame, str]:
        return self._repeated(df, by), "count(*)"


class UniqueDigest(Unique):
    """Variant of ``Unique`` for long, incompressible keys in data that is cheap to rescan.

    Counts short key hashes first, then compares full keys only where the hash is duplicated.
    """

    def _repeated(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        hashed = df.selectExpr("*", f"{key_hash(self.key)} AS _hash")
        dup_hashes = materialize(
            hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
        )
        candidates = (
            hashed.join(F.broadcast(dup_hashes), "_hash", "left_semi")
            if fits_broadcast(dup_hashes)
            else df
        )
        return super()._repeated(candidates, by)


class Relationship(Check):
    """Referential integrity check: fails for every row with no match in the same column of ``parent``.

    Finds the orphan keys first, then joins back to their rows using ``spread_by`` as the salt.
    """

    def __init__(self, column: str, parent: str, spread_by: str = "to_json(struct(*))"):
        super().__init__("relationships", column)
        self.parent, self.spread_by = parent, spread_by

    def _unknown(
        self, df: DataFrame, tables: Tables, by: Sequence[str] = ()
    ) -> DataFrame:
        key_counts = (
            df.filter(f"{self.column} IS NOT NULL")
            .groupBy(self.column, *by)
            .agg(*named(_n="count(*)"))
        )
        return key_counts.join(
            tables[self.parent].select(self.column), self.column, "left_anti"
        )

    def offenders(self, df: DataFrame, tables: Tables | None = None) -> DataFrame:
        orphan_keys = materialize(self._unknown(df, tables).select(self.column))
        return lookup_join(df, orphan_keys, self.column, self.spread_by, "left_semi")

    def tally(
        self, df: DataFrame, tables: Tables, by: Sequence[str]
    ) -> tuple[DataFrame, str]:
        return self._unknown(df, tables, by), "coalesce(sum(_n), 0)"


def count_failures(
    df: DataFrame,
    checks: Sequence[Check],
    tables: Tables | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``check_name``, ``column_name`` and ``n_failures`` for each check and ``by`` group.

    Checks that aggregate the input rows directly share a single table scan.
    """
    scans: dict[int, tuple[DataFrame, list[str]]] = {}
    for check in checks:
        source_df, count_expr = check.tally(df, tables or {}, by)
        scans.setdefault(id(source_df), (source_df, []))[1].append(
            f"struct({literal(check.name)} AS check_name, {literal(check.column)} AS column_name,"
            f" {count_expr} AS n_failures)"
        )
    results = [
        source_df.groupBy(*by).agg(*named(_results=f"array({', '.join(result_exprs)})"))
        for source_df, result_exprs in scans.values()
    ]
    return reduce(DataFrame.union, results).selectExpr(*by, "inline(_results)")


def find_rule_violations(
    df: DataFrame, rules: Sequence[Rule], output_columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and violated ``rule``, with ``output_columns``, in a single scan."""
    violation_exprs = ", ".join(
        f"IF({rule.broken}, {literal(rule.name)}, NULL)" for rule in rules
    )
    return df.selectExpr(
        f"explode(array({violation_exprs})) AS rule", *output_columns
    ).filter("rule IS NOT NULL")
