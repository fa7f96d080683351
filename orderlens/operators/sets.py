"""Set equality and union cardinality, without exploding each set once per holder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import join_aggregate, matching
from orderlens.sources.scratch import materialize


def group_identical_sets(df: DataFrame, member_col: str, value_col: str) -> DataFrame:
    """Group the members in ``member_col`` that have identical sets of ``value_col`` values.

    Input rows must be distinct and non-null. Each member gets a ``group`` id (the group's smallest
    member) and the group size as ``members``. Sets are compared by 128-bit digests.
    """
    digest = F.expr(
        f"struct(bit_xor(xxhash64({value_col})), bit_xor(xxhash64(1, {value_col}))) AS digest"
    )
    digests = materialize(df.groupBy(member_col).agg(digest))
    groups = digests.groupBy("digest").agg(
        F.min(member_col).alias("group"), F.count("*").alias("members")
    )
    return materialize(join_aggregate(digests, groups, "digest").drop("digest"))


def compute_union_sizes(holder_sets: DataFrame, set_elements: DataFrame) -> DataFrame:
    """Return each ``holder`` of a non-empty set with the ``size`` of the union of its sets.

    ``holder_sets`` has (holder, set) rows and ``set_elements`` has (set, element) rows. Duplicates
    and rows with nulls are ignored. Elements unique to one set, and those in the holder's main set
    (the one with the most shared elements), come from per-set counts. Only the rest are expanded
    per holder and deduplicated.
    """
    holder_sets = holder_sets.toDF("holder", "set").dropna().distinct()
    set_elements = materialize(set_elements.toDF("set", "element").dropna().distinct())
    shared_elements = materialize(
        matching(
            set_elements,
            set_elements.groupBy("element").count().filter("count > 1"),
            "element",
        )
    )
    set_sizes = (
        set_elements.selectExpr("set", "1 AS own", "0 AS shared")
        .union(shared_elements.selectExpr("set", "-1", "1"))
        .groupBy("set")
        .agg(F.sum("own").alias("own"), F.sum("shared").alias("shared"))
    )
    holder_set_sizes = materialize(join_aggregate(holder_sets, set_sizes, "set"))
    base_counts = holder_set_sizes.groupBy("holder").agg(
        F.expr("sum(own) + max(shared) AS size")
    )
    overlapping_sets = holder_set_sizes.filter("shared > 0")
    main_sets = overlapping_sets.groupBy("holder").agg(
        F.expr("max_by(set, struct(shared, set)) AS main")
    )
    remaining_elements = (
        join_aggregate(overlapping_sets, main_sets, "holder")
        .filter("set != main")
        .join(shared_elements, "set")
        .join(
            shared_elements.withColumnRenamed("set", "main"),
            ["main", "element"],
            "left_anti",
        )
        .select("holder", "element")
        .distinct()
    )
    partial_counts = base_counts.union(remaining_elements.selectExpr("holder", "1L"))
    return partial_counts.groupBy("holder").agg(F.sum("size").alias("size"))
