"""Reusable data quality checks."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from ringledger.operators.columns import sum_or_zero

Readers = Mapping[str, Callable[[Column], Column]]


def outside_domain(value: Column, allowed: Collection[str]) -> Column:
    """Return true for values not in ``allowed``. Nulls pass, as in a SQL CHECK constraint."""
    return value.isNotNull() & ~value.isin(*allowed)


def _unreadable_text(name: str, parser: Callable[[Column], Column]) -> Column:
    return when(parser(col(name)).isNull(), col(name))


def collect_violations(
    df: DataFrame, checks: Sequence[tuple[str, str, Column]], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and failed check.

    Each check is a (column name, problem, violation condition) tuple.
    """
    conditions = {
        f"_holds_{index}": condition for index, (_, _, condition) in enumerate(checks)
    }
    violation_structs = [
        when(
            col(condition_col),
            struct(
                lit(name).alias("column_name"),
                lit(problem).alias("problem"),
                col(name).alias("raw_value"),
            ),
        )
        for condition_col, (name, problem, _) in zip(conditions, checks)
    ]
    violations = df.withColumns(conditions).select(
        *keep, inline(array(*violation_structs))
    )
    return violations.dropna(subset="problem")


def unreadable(parsers: Readers) -> list[tuple[str, str, Column]]:
    """Build :func:`collect_violations` checks for non-null values that parse to null."""
    return [
        (name, "unreadable", _unreadable_text(name, parser).isNotNull())
        for name, parser in parsers.items()
    ]


def count_unreadable(df: DataFrame, parsers: Readers) -> DataFrame:
    """Return one row per parsed column with the count and minimum of its unparseable values."""
    unparseable = df.select(
        [_unreadable_text(name, parser).alias(name) for name, parser in parsers.items()]
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            F.count(name).alias("bad_values"),
            F.min(name).alias("least_bad_value"),
        )
        for name in parsers
    ]
    return unparseable.agg(array(*column_stats).alias("verdicts")).select(
        inline("verdicts")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, row count and non-null count."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(df[name]).alias("non_null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def check_constraints(
    df: DataFrame, rules: Mapping[str, Column], key: str
) -> DataFrame:
    """Check ``rules`` and the uniqueness of ``key`` in a single scan, returning one row per check.

    ``rules`` maps each rule name to its violation condition. ``first_<key>`` is the smallest
    violating key, as a starting point for debugging.
    """
    key_counts = df.groupBy(key).agg(
        F.count("*").alias("_rows"),
        array(*[count_if(condition) for condition in rules.values()]).alias("_broken"),
    )
    violation_counts = {name: col("_broken")[index] for index, name in enumerate(rules)}
    violation_counts[f"unique:{key}"] = col("_rows") - 1
    rule_results = [
        struct(
            lit(name).alias("rule_name"),
            sum_or_zero("_rows").alias("checked_rows"),
            sum_or_zero(count).alias("violations"),
            F.min(when(count > 0, col(key))).alias(f"first_{key}"),
        )
        for name, count in violation_counts.items()
    ]
    report = key_counts.agg(array(*rule_results).alias("verdicts")).select(
        inline("verdicts")
    )
    return report.withColumn("passed", col("violations") == 0)
