"""Mixing sources to target weights, with built-in functions only.

Each source's documents are put in a seeded random order and read as one stream of words, from the
start again if need be, until the source's quota is met. The streams are cut into blocks. A
hypergeometric splitting tree decides how many blocks of each source every shard gets, the shards
draw disjoint ranges of the permuted blocks, and each is shuffled on its own.

The input needs a ``source`` column beside ``doc_id`` and ``text``. The targets come from one sorted
pass over a row per source. Everything else is spread out, however many or large the sources are.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    signum,
    split,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from wakeledger.llm.documents import (
    WHITE_SPACE,
    nest_document,
    text_or_empty,
    unnest_document,
    word_count,
)
from wakeledger.llm.expressions import div
from wakeledger.llm.hypergeometric import allocate_quotas
from wakeledger.llm.staging import stage
from wakeledger.operators.sizes import get_shuffle_partitions
from wakeledger.operators.skew import SPLITS_PER_PARTITION
from wakeledger.sources.scratch import materialize

# A prime above any number of blocks, so that multiplying by it permutes their numbers.
_PRIME = 618_033_988_749_894_923


@dataclass(frozen=True)
class MixConfig:
    """What to mix.

    ``weight`` is an expression over ``source``, such as `named_weights`; null or less than zero
    counts as zero. The mix holds ``total_share`` times the words of the input. A source gives at
    most ``max_epochs`` times its own words, and what it cannot give is shared among the others by
    weight. With ``whole_documents``, the document in which a quota ends is taken whole if at least
    half of it fits and is otherwise left out; without, it is cut and the quota is met to the word.
    There are ``min_shards`` shards, or more if each would exceed ``shard_words``.
    """

    weight: Column
    total_share: float = 1.0
    max_epochs: int = 1
    whole_documents: bool = False
    block_words: int = 2048
    shard_words: int = 2**24
    min_shards: int = 64
    seed: int = 0


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Weights by source name, None being the null source. Other sources are left out."""
    keys = (array(lit(name).cast("string")) for name in weights)
    values = (lit(float(weight)) for weight in weights.values())
    return map_from_arrays(array(*keys), array(*values))[array("source")]


def cycling_weights(*weights: float) -> Column:
    """These weights, repeating, for the sources in code point order with null last."""
    place = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[place % len(weights)]


def mix_documents(
    docs: DataFrame, recipe: MixConfig, with_shard: bool = False
) -> DataFrame:
    """The mix in training order: a row of ``docs`` for each time that `plan_mix` takes it.

    Shards are dealt to the partitions in turn. Each lies within one, already shuffled, so it can
    be written as it is. ``with_shard`` adds its number as the column ``shard``.

    The mix is planned without the texts, whose words are counted once. That plan grows with the
    corpus, so it is never broadcast: the texts meet it, unsorted, on their way to the shards.
    """
    plan = plan_mix(docs.select("doc_id", "source", "text"), recipe)
    orders = stage(
        plan.selectExpr("row_key.*", "shard", "place", "nullif(taken, size) AS cut")
    )
    rows = _add_repeat_index(
        nest_document(docs, key=_random_sort_key(recipe)),
        orders.filter("repeat = 1").select("key"),
    )
    copies = rows.join(
        orders.filter("shard IS NOT NULL").hint("shuffle_hash"), ["key", "repeat"]
    )

    words = split(col("document.text"), f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")
    cut_text = array_join(F.slice(words, 1, col("cut").cast("int")), "")
    document = when(col("cut").isNotNull(), col("document").withField("text", cut_text))
    cut = copies.select(
        document.otherwise(col("document")).alias("document"), "shard", "place"
    )
    dealt = cut.repartitionById(get_shuffle_partitions(docs.sparkSession), "shard")
    shuffled = dealt.sortWithinPartitions("shard", "place")
    return (
        unnest_document(shuffled, "shard") if with_shard else unnest_document(shuffled)
    )


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """What the mix takes of each row of ``docs``, with one result row per ``epoch`` that takes it.

    ``size``, ``source_size``, ``target`` and ``taken`` count words. ``shard`` and ``place``, the
    sort key within it, say where the copy goes. A row that is never taken, such as one without
    words, appears once, with ``taken`` 0 and no shard. Null is a source like any other. Repeated
    rows and rows that share an id are separate documents, which ``row_key`` tells apart. The plan
    depends on the rows and the recipe alone, not on their order or partitioning. The texts are
    read once and left out of the result.
    """
    rows = _add_sort_keys(docs, recipe).withColumn(
        "document", col("document").dropFields("text")
    )
    results = (
        "row_key",
        "size",
        "source_size",
        "target",
        "epoch",
        "taken",
        "shard",
        "place",
    )
    return unnest_document(_sample_mix(materialize(rows), recipe), *results)


def _random_sort_key(recipe: MixConfig) -> Column:
    """What orders a source's rows at random. Only rows with the same id and text share it."""
    rank = shiftrightunsigned(xxhash64(lit(recipe.seed), "doc_id", "text"), 2)
    return struct("source", rank.alias("rank"), "doc_id")


def _add_repeat_index(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Add which ``repeat`` of its key each row is. Only rows with a repeated key move for that."""
    if repeated.isEmpty():
        return rows.withColumn("repeat", lit(0))
    repeated = materialize(repeated)
    in_turn = (
        row_number().over(Window.partitionBy("key").orderBy(to_json("document"))) - 1
    )
    single = rows.join(repeated, "key", "left_anti").withColumn("repeat", lit(0))
    return single.union(
        rows.join(repeated, "key", "left_semi").withColumn("repeat", in_turn)
    )


def _add_sort_keys(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Each row's ``key`` in its ``stream``, which is cut so that no task sees a whole source."""
    stretches = SPLITS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    size = word_count(text_or_empty())
    rows = nest_document(
        docs, stream=struct("source"), key=_random_sort_key(recipe), size=size
    )
    return rows.withColumn("stretch", div(col("key.rank"), 2**62 // stretches))


def _sample_mix(rows: DataFrame, recipe: MixConfig) -> DataFrame:
    stretches = materialize(
        rows.groupBy("stream", "stretch").agg(F.sum("size").alias("words"))
    )
    sources = materialize(_compute_quotas(stretches, recipe))

    earlier = F.sum("words").over(_cumulative_window(["stream"], "stretch")) - col(
        "words"
    )
    offsets = stretches.select("stream", "stretch", earlier.alias("offset")).join(
        sources, "stream"
    )
    placed = _add_word_offsets(rows).join(materialize(offsets), ["stream", "stretch"])
    return _assign_shards(_copies(placed, recipe), sources, recipe)


def _add_word_offsets(rows: DataFrame) -> DataFrame:
    """Add the words that precede each row ``within`` its stretch, and a unique ``row_key``."""
    so_far = _cumulative_window(["stream", "stretch"], "key.rank", "key.doc_id")
    repeat = row_number().over(so_far) - F.rank().over(so_far)
    return rows.withColumns(
        {
            "within": F.sum("size").over(so_far) - col("size"),
            "row_key": struct("key", repeat.alias("repeat")),
        }
    )


def _cumulative_window(keys: list[str], *order: Column | str) -> Window:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _compute_quotas(stretches: DataFrame, recipe: MixConfig) -> DataFrame:
    """Each source's target, by water-filling, and its quota of words and of blocks.

    Sources reach their caps in the order of cap over weight. Supposing that all before one are
    capped gives a level, in words per weight, that is never too high, and is right for one of them.
    """
    weight = col("weight")
    cap = col("cap")
    everyone = Window.partitionBy()
    so_far = _cumulative_window([], try_divide(cap, weight), "stream")
    budget = recipe.total_share * F.sum("source_size").over(everyone)
    level = try_divide(
        budget - (F.sum(cap).over(so_far) - cap),
        F.sum(weight).over(everyone) - (F.sum(weight).over(so_far) - weight),
    )
    highest = coalesce(F.max("level").over(everyone), lit(0.0))
    return (
        stretches.groupBy("stream")
        .agg(F.sum("words").alias("source_size"))
        .withColumn("source", col("stream.source"))
        .withColumn("weight", greatest(recipe.weight.cast("double"), lit(0.0)))
        .withColumn("cap", signum(weight) * recipe.max_epochs * col("source_size"))
        .withColumns({"level": level, "colour": row_number().over(so_far) - 1})
        .withColumn("target", least(cap, highest * weight))
        .withColumn("quota", floor(col("target") + 0.5))
        .withColumn("blocks", ceil(col("quota") / recipe.block_words))
        .select("stream", "colour", "source_size", "target", "quota", "blocks")
    )


def _copies(placed: DataFrame, recipe: MixConfig) -> DataFrame:
    """Each document's position in every pass over its stream, and its words within the quota."""
    taken = expr("greatest(0, least(size, quota - position))")
    if recipe.whole_documents:
        taken = when(2 * taken >= col("size"), col("size")).otherwise(0)
    return (
        placed.withColumn("epoch", explode(lit(list(range(recipe.max_epochs)))))
        .withColumn("position", expr("epoch * source_size + offset + within"))
        .withColumn("taken", taken)
        .filter("taken > 0 OR epoch = 0")
    )


def _assign_shards(
    copies: DataFrame, sources: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Send each copy to the shard that drew the block in which it starts."""
    words = sources.agg(F.sum("quota")).first()[0] or 0
    shards = max(recipe.min_shards, math.ceil(words / recipe.shard_words))
    blocks = greatest("blocks", lit(1))

    # A cell is about as wide as one shard's range of tickets, which makes the lookup an equi-join.
    def cell(ticket: Column) -> Column:
        return div(ticket * least(blocks, lit(shards)), blocks)

    cells = sequence(cell(col("first")), cell(expr("first + count - 1")))
    drawn = (
        allocate_quotas(
            sources.selectExpr("colour", "blocks AS quota"), shards, recipe.seed
        )
        .join(sources.select("colour", "blocks"), "colour")
        .withColumn("drawn_cell", explode(cells))
        .selectExpr("colour AS drawn_colour", "drawn_cell", "first", "count", "shard")
    )

    block = div(col("position"), recipe.block_words).cast("decimal(18, 0)")
    ticket = pmod(block * _PRIME + xxhash64(lit(recipe.seed), "stream"), blocks)
    holds_ticket = expr(
        "colour = drawn_colour AND cell = drawn_cell AND ticket >= first AND ticket < first + count"
    )
    return (
        copies.withColumn("ticket", ticket.cast("bigint"))
        .withColumn("cell", cell(col("ticket")))
        .join(materialize(drawn), holds_ticket, "left")
        .withColumn("shard", when(col("taken") > 0, col("shard")))
        .withColumn("place", xxhash64("row_key", "epoch"))
    )
