"""Random allocation of exact quotas to shards by hypergeometric sampling, using only counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wakeledger.llm.expressions import div, let
from wakeledger.operators.sizes import get_shuffle_partitions
from wakeledger.sources.scratch import materialize

FAN_OUT = 128

# The probability of a count this many standard deviations from the mean is below double precision.
_TAIL_DEVIATIONS = 12
_LEFT_CAPACITIES = "slice(hands, 1, shiftright(size(hands), 1))"
_RIGHT_CAPACITIES = "slice(hands, shiftright(size(hands), 1) + 1, size(hands))"


def allocate_quotas(
    quotas: DataFrame, num_shards: int, seed: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Allocate each category's ``quota`` to shards as if by randomly permuting all the items.

    ``quotas`` has one row per category, identified by ``colour`` and numbered from 0. Each tree
    node holds the counts allocated to a range of shards for a range of categories, and samples
    its left child's share from a multivariate hypergeometric distribution. Every quota is
    therefore met exactly, and shard totals differ by at most one.

    Categories and shards are both grouped recursively by ``fan_out``, and groups are allocated
    before their members. No row holds more than ``fan_out`` of either, and the cost scales with
    the number of nonzero counts.

    Returns ``colour``, ``shard``, ``first`` and ``count``: the shard receives ``count`` items of
    the category, starting at offset ``first``. Zero counts are omitted.
    """
    if fan_out < 2:
        raise ValueError("a bundle must have room for two members")
    num_categories, num_items = quotas.agg(
        F.count("*"), zeroifnull(F.sum("quota"))
    ).first()
    depth = (min(num_shards, fan_out) - 1).bit_length()
    left_share = _sample_left_share()
    allocations = {
        width: _even_shares(quotas.sparkSession, num_items, num_shards, width)
        for width in _group_widths(num_shards, fan_out)
    }
    for category_width in _group_widths(num_categories, fan_out):
        category_counts = quotas.groupBy(
            div(col("colour"), category_width).alias("colour")
        ).agg(expr("0L AS shard"), expr("0L AS first"), F.sum("quota").alias("count"))
        for shard_width, shard_counts in allocations.items():
            level_seed = xxhash64(lit(seed), lit(category_width), lit(shard_width))
            roots = _build_root_nodes(
                category_counts.filter("count > 0"), shard_counts, fan_out
            )
            leaves = _split_to_leaves(
                roots.withColumn("seed", level_seed), depth, left_share
            )
            category_counts = allocations[shard_width] = materialize(leaves)
    return allocations[1].withColumn("shard", col("shard").cast("int"))


def sample_hypergeometric(
    successes: Column, failures: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, given ``seed``.

    Uses the Gumbel-max trick: one pass over the possible counts selects the one with the highest
    log-probability plus Gumbel noise, which samples the distribution without normalising it.
    """
    success_rate = successes / greatest(successes + failures, lit(1))
    mean = draws * success_rate
    half_width = _TAIL_DEVIATIONS * (sqrt(mean * (1 - success_rate)) + 1)
    min_count = greatest(lit(0), draws - failures, floor(mean - half_width))
    max_count = least(successes, draws, ceil(mean + half_width))

    def add_gumbel_noise(count: Column, log_odds: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / 2**52
        return struct(
            (log_odds - log(-log(uniform))).alias("noisy"), count.alias("count")
        )

    def update_best(state: Column, count: Column) -> Column:
        pmf_ratio = (
            (successes - count + 1)
            / count
            * (draws - count + 1)
            / (failures - draws + count)
        )
        log_odds = when(
            count > min_count, state["log_odds"] + log(pmf_ratio)
        ).otherwise(0.0)
        best = greatest(state["best"], add_gumbel_noise(count, log_odds))
        return struct(log_odds.alias("log_odds"), best.alias("best"))

    initial_state = struct(
        lit(0.0).alias("log_odds"), add_gumbel_noise(min_count, lit(0.0)).alias("best")
    )
    return aggregate(sequence(min_count, max_count), initial_state, update_best)[
        "best"
    ]["count"]


def _group_widths(count: int, fan_out: int) -> list[int]:
    """Return the group size at each level of a tree over ``count`` elements, from largest to 1."""
    widths = [1]
    while widths[0] * fan_out < count:
        widths.insert(0, widths[0] * fan_out)
    return widths


def _even_shares(
    spark: SparkSession, num_items: int, num_shards: int, width: int
) -> DataFrame:
    """Return the total item count, across all categories, for each group of ``width`` shards."""

    def start_offset(group_id: Column) -> Column:
        return div(
            least(group_id * width, lit(num_shards)).cast("decimal(18, 0)") * num_items,
            num_shards,
        )

    share = start_offset(col("id") + 1) - start_offset(col("id"))
    shard_groups = spark.range(-(-num_shards // width)).withColumn("count", share)
    return shard_groups.selectExpr("0L AS colour", "id AS shard", "count").filter(
        "count > 0"
    )


def _build_root_nodes(
    category_counts: DataFrame, shard_counts: DataFrame, fan_out: int
) -> DataFrame:
    """Build one root node for each pair of a category group and a shard group.

    A node holds the available counts per category (``urn``) and the capacities per shard
    (``hands``). Both inputs count the same items, one broken down by the members of the category
    group and the other by the members of the shard group.
    """
    supply_expr = "struct(colour, first, count) AS pile"
    demand_expr = "struct(shard, count) AS hand"
    supply = category_counts.selectExpr(
        f"colour div {fan_out} AS colours", "shard AS shards", supply_expr
    )
    demand = shard_counts.selectExpr(
        "colour AS colours", f"shard div {fan_out} AS shards", demand_expr
    )
    # These rows are few but expensive to process, so AQE must not coalesce their partitions.
    return (
        supply.unionByName(demand, allowMissingColumns=True)
        .repartition(
            get_shuffle_partitions(category_counts.sparkSession), "colours", "shards"
        )
        .groupBy("colours", "shards")
        .agg(
            sort_array(collect_list("pile")).alias("urn"),
            sort_array(collect_list("hand")).alias("hands"),
        )
    )


def _split_to_leaves(nodes: DataFrame, depth: int, left_share: Column) -> DataFrame:
    """Bisect each node's shards, splitting its items between the halves, down to single shards."""
    for _ in range(depth):
        nodes = nodes.withColumn("left", left_share).select(inline(_child_nodes()))
    return nodes.select(col("hands")[0]["shard"].alias("shard"), inline("urn"))


def _sample_left_share() -> Column:
    """Sample the left child's counts one category at a time, each against all remaining ones."""

    def array_sum(counts: Column) -> Column:
        return aggregate(counts, lit(0).cast("bigint"), lambda acc, x: acc + x)

    def make_state(items: Column, draws: Column, drawn: Column) -> Column:
        return struct(items.alias("items"), draws.alias("draws"), drawn.alias("drawn"))

    def sample_category(state: Column, category: Column) -> Column:
        remaining = state["items"] - category["count"]
        draws = state["draws"]
        drawn = state["drawn"]
        return let(
            sample_hypergeometric(
                category["count"],
                remaining,
                draws,
                xxhash64("seed", category["colour"]),
            ),
            lambda sampled: make_state(
                remaining, draws - sampled, array_append(drawn, sampled)
            ),
        )

    left_capacity = array_sum(expr(_LEFT_CAPACITIES)["count"])
    initial_state = make_state(
        array_sum(col("urn.count")), left_capacity, array().cast("array<bigint>")
    )
    return aggregate("urn", initial_state, sample_category)["drawn"]


def _child_nodes() -> Column:
    def build_child_sql(capacities: str, offset: str, count: str) -> str:
        category_sql = (
            f"struct(pile.colour AS colour, {offset} AS first, {count} AS count)"
        )
        urn_sql = f"filter(zip_with(urn, left, (pile, got) -> {category_sql}), pile -> pile.count > 0)"
        return f"struct({capacities} AS hands, {urn_sql} AS urn, xxhash64(seed, {capacities}) AS seed)"

    left = build_child_sql(_LEFT_CAPACITIES, "pile.first", "got")
    right = build_child_sql(_RIGHT_CAPACITIES, "pile.first + got", "pile.count - got")
    return expr(f"filter(array({left}, {right}), child -> size(child.hands) > 0)")
