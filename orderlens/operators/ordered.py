"""Global order without a single partition.

``Window.orderBy`` with no partition moves every row to one task. These
helpers instead cut the rows into ranges of the sort order, sort each range
in its own task and write it with the number of its range and each row's
place in it. Adding what stands in earlier ranges, a table of one row per
range, turns places and sums within a range into those of the whole table.

Spark picks the ranges from a sample of full sort keys, so a hot value of the
leading key is still split by the later keys. Any ranges give the same exact
answer, and since the sorted rows are written, every later step sees the same
ones. The sort key should be a total order (end it with a unique column) for
positions to be deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize

# Number of a row's range and, in the lower 33 bits, its place in that range.
ROW = "_row_in_order"
BUCKET = "_bucket"


@dataclass(frozen=True)
class SortKey:
    column: str
    descending: bool = False

    def expr(self) -> Column:
        return F.col(self.column).desc() if self.descending else F.col(self.column).asc()


def _keys(order: Sequence) -> list[SortKey]:
    out = []
    for k in order:
        if isinstance(k, SortKey):
            out.append(k)
        elif isinstance(k, str):
            out.append(SortKey(k))
        elif isinstance(k, tuple):
            out.append(SortKey(k[0], k[1] == "desc"))
        else:
            raise TypeError(f"sort key must be a column name, (name, 'asc'|'desc') or SortKey, got {k!r}")
    return out


def write_in_order(df: DataFrame, order: Sequence, n_buckets: int | None = None) -> DataFrame:
    """``df`` written in ``order``, with the number of each row's range and its place there.

    Without ``n_buckets`` there are as many ranges as shuffle partitions, or
    fewer where adaptive execution finds them small.
    """
    sort = [k.expr() for k in _keys(order)]
    ranges = df.repartitionByRange(n_buckets, *sort) if n_buckets else df.repartitionByRange(*sort)
    numbered = ranges.sortWithinPartitions(*sort).withColumn(ROW, F.monotonically_increasing_id())
    return materialize(numbered, "in-order").withColumn(BUCKET, F.shiftright(ROW, 33))


def with_running_totals(
    df: DataFrame,
    order: Sequence,
    sums: dict[str, Column] | None = None,
    position: str | None = "_pos",
    n_buckets: int | None = None,
    total: str | None = None,
    maxima: dict[str, Column] | None = None,
) -> DataFrame:
    """Add a 0-based global position and inclusive running sums and maxima in ``order``.

    ``order`` lists column names, ``(name, 'desc')`` pairs or :class:`SortKey`;
    ``sums`` and ``maxima`` map an output name to the column to accumulate. With ``total``,
    the table's row count is added as that column, taken from the same
    per-bucket totals.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    value_cols = {f"_v_{k}": v for k, v in (sums | maxima).items()}
    merge = {f"_v_{k}": F.sum if k in sums else F.max for k in sums | maxima}
    rows = write_in_order(df.select("*", *[v.alias(k) for k, v in value_cols.items()]), order, n_buckets)
    totals = rows.groupBy(BUCKET).agg(
        F.count(F.lit(1)).alias("_n"), *[merge[k](k).alias(f"_t{k}") for k in value_cols]
    )
    # One row per range: the windows over it are tiny.
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        BUCKET,
        F.sum("_n").over(Window.partitionBy()).alias("_all_n"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[merge[k](f"_t{k}").over(before).alias(f"_off{k}") for k in value_cols],
    )
    running = Window.partitionBy(BUCKET).orderBy(ROW).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select("*", *[merge[k](k).over(running).alias(f"_r{k}") for k in value_cols])
    out = local.join(F.broadcast(offsets), BUCKET, "inner")
    extra = []
    if position:
        place = F.col(ROW) - F.shiftleft(F.col(BUCKET), 33)
        extra.append((F.col("_off_n") + place).cast("bigint").alias(position))
    for name in sums:
        extra.append((F.coalesce(F.col(f"_off_v_{name}"), F.lit(0)) + F.col(f"_r_v_{name}")).alias(name))
    for name in maxima:
        extra.append(F.greatest(f"_off_v_{name}", f"_r_v_{name}").alias(name))
    if total:
        extra.append(F.col("_all_n").cast("bigint").alias(total))
    return out.select(*df.columns, *extra)


def with_previous(
    df: DataFrame,
    partition: str,
    order: Sequence[str],
    value: str,
    output: str,
    n_buckets: int | None = None,
) -> DataFrame:
    """``lag(value)`` within ``partition`` in ``order``, without one task per hot group.

    Inside a range of the global ``(partition, *order)`` order a plain lag is
    used, and the first row of each range takes the last row of the previous
    range when it belongs to the same group. ``order`` must end with a unique
    column.
    """
    rows = write_in_order(df, [partition, *order], n_buckets)
    within = Window.partitionBy(BUCKET).orderBy(ROW)
    local = rows.select(
        "*",
        F.lag(partition).over(within).alias("_prev_group"),
        F.lag(value).over(within).alias("_prev_value"),
        (F.row_number().over(within) == 1).alias("_first"),
    )
    tails = rows.groupBy(BUCKET).agg(
        F.max_by(F.col(partition), F.col(ROW)).alias("_tail_group"),
        F.max_by(F.col(value), F.col(ROW)).alias("_tail_value"),
    )
    # Carry the previous range's last row; one row per range.
    prior = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(
        BUCKET,
        F.last("_tail_group").over(prior).alias("_carry_group"),
        F.last("_tail_value").over(prior).alias("_carry_value"),
    )
    joined = local.join(F.broadcast(carry), BUCKET, "left")
    same_in_bucket = F.when(F.col("_prev_group") == F.col(partition), F.col("_prev_value"))
    same_across = F.when(F.col("_carry_group") == F.col(partition), F.col("_carry_value"))
    prev = F.when(F.col("_first"), same_across).otherwise(same_in_bucket)
    return joined.select(*df.columns, prev.alias(output))


def with_counts_up_to(
    df: DataFrame, groups: Sequence[str], value: str, counts: dict[str, Column] | None = None
) -> DataFrame:
    """Per group and distinct value, how many of the group's rows have that value or a smaller one.

    Returns the groups, the value and, for each name in ``counts`` (an
    aggregate; by default ``n``, the number of rows), ``name_upto`` and
    ``name_total``. Any order statistic or share of a group is then one
    aggregate over these rows, however many rows one group holds. NULL
    values are left out; NULL groups are groups.
    """
    counts = counts or {"n": F.count(F.lit(1))}
    groups = list(groups)
    per_value = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(*[c.alias(k) for k, c in counts.items()])
    running = with_running_totals(per_value, [*groups, value], {f"{k}_upto": F.col(k) for k in counts}, position=None)
    whole = running.groupBy(*[F.col(g).alias(f"_g_{g}") for g in groups]).agg(
        *[F.sum(k).alias(f"{k}_total") for k in counts], *[F.min(F.col(f"{k}_upto") - F.col(k)).alias(f"_before_{k}") for k in counts]
    )
    same = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups]
    return running.join(whole, same).select(
        *groups, value, *[(F.col(f"{k}_upto") - F.col(f"_before_{k}")).alias(f"{k}_upto") for k in counts], *[f"{k}_total" for k in counts]
    )


def median_of(value: str, n: str = "n") -> Column:
    """Exact median as an aggregate over rows of :func:`with_counts_up_to`; the mean of the middle two for an even count."""
    twice, total = F.col(f"{n}_upto") * 2, F.col(f"{n}_total")
    low, high = F.min(F.when(twice >= total, F.col(value))), F.min(F.when(twice > total, F.col(value)))
    return (low + high) / 2
