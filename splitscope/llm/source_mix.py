"""Mixing sources to target weights by weighted sampling with exponential keys.

Every document draws an exponential key divided by its quality weight (Efraimidis and
Spirakis), so that taking documents in key order is weighted sampling without
replacement. A source's target buys complete epochs first; what is left buys the
documents with the smallest keys, whose sizes are summed in key order up to the budget;
one more document, the best fitting one, closes the gap that remains.

The prefix sum never sorts a source in one task. Sizes are added up per cell of the
key's logarithm, the running total of the cells finds the cell in which the budget ends,
and a finer grid and at last the documents of a single fine cell fix the cut. A cell of
the logarithm holds a bounded share of the documents whatever their weights are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitscope.llm.staging import free_name, keyed, staged, word_count

#: Cells per unit of the key's logarithm: a coarse grid, then a finer one inside one coarse cell.
GRIDS = (16, 1024)


def quality_weight(text: Column) -> Column:
    """Weight of a document, 0.1 to 1: the share of letters among its characters other than white space."""
    visible = F.char_length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))
    letters = F.char_length(F.regexp_replace(text, r"\P{L}+", ""))
    return F.greatest(F.lit(0.1), F.coalesce(letters / F.nullif(visible, F.lit(0)), F.lit(0.1)))


def log_key(id_col: Column, weight: Column, seed: int) -> Column:
    """Logarithm of the exponential key; the same id and seed always draw the same key."""
    uniform = (F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 12) + 0.5) / float(2**52)
    return F.log(-F.log(uniform)) - F.log(weight)


def source_targets(totals: DataFrame, weights: Sequence[float], cap: float, share: float) -> DataFrame:
    """Words each source owes the mix.

    ``totals`` has one row per source with ``source_size``. In code-point order, null
    last, the sources weigh ``weights``, repeating, and divide ``share`` of all words. No
    target exceeds ``cap`` times its source; the excess goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", F.lit(list(map(float, weights)))[place % len(weights)])
    limited = weighed.withColumn("most", F.col("source_size") * float(cap))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # Sources fill up in order of room per weight. Sharing what the full ones leave gives a
    # level per source, and the highest of these levels is the one at which all is shared.
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (
        limited.withColumn("level", level)
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def drawn(docs: DataFrame, name: Column, source_col: str, text_col: str, weight: Column | None, seed: int) -> list[Column]:
    """The columns the draw works on: source, size and logarithm of the key."""
    weight = quality_weight(F.col(text_col)) if weight is None else weight
    return [
        docs[source_col].alias("source"),
        word_count(docs[text_col]).alias("size"),
        log_key(name, weight, seed).alias("log_key"),
    ]


def _cell(grid: int) -> Column:
    return F.floor(F.col("log_key") * grid)


def mix_plan(sized: DataFrame, weights: Sequence[float], cap: float, share: float) -> DataFrame:
    """Per source its target, complete epochs, and the key up to which one more copy is taken.

    ``sized`` has ``id``, ``source``, ``size`` and ``log_key``.
    """
    totals = staged(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    plan = staged(
        source_targets(totals, weights, cap, share)
        .withColumn("epochs", whole.cast("int"))
        .withColumn("left", F.col("target") - F.col("epochs") * F.col("source_size")),
        "source-targets",
    )
    # The budget still to fill in the cell in which it ends, first of the coarse grid.
    open_cells = plan.select(F.col("source").alias("owner"), "left", F.lit(None).cast("long").alias("outer_cell"))
    outer = None
    in_order = Window.partitionBy("owner").orderBy("cell")
    for grid in GRIDS:
        same = F.col("source").eqNullSafe(F.col("owner"))
        inside = same if outer is None else same & (_cell(outer) == F.col("outer_cell"))
        cells = (
            sized.join(open_cells, inside)
            .groupBy("owner", "left", _cell(grid).alias("cell"))
            .agg(F.sum("size").alias("cell_size"))
            .withColumn("reached", F.sum("cell_size").over(in_order))
            .where(F.col("reached") >= F.col("left"))
            .withColumn("nth", F.row_number().over(in_order))
            .where("nth = 1")
        )
        open_cells = staged(
            cells.select("owner", (F.col("left") - F.col("reached") + F.col("cell_size")).alias("left"), F.col("cell").alias("outer_cell")),
            "open-cells",
        )
        outer = grid
    owned = F.col("source").eqNullSafe(F.col("owner"))
    by_key = Window.partitionBy("owner").orderBy("log_key", "id").rowsBetween(Window.unboundedPreceding, 0)
    fits = F.col("reached") <= F.col("left")
    cuts = (
        sized.join(open_cells, owned & (_cell(outer) == F.col("outer_cell")))
        .withColumn("reached", F.sum("size").over(by_key))
        .groupBy("owner", F.col("outer_cell").alias("last_cell"))
        .agg(
            F.max(F.when(fits, F.struct("log_key", "id"))).alias("last_taken"),
            (F.first("left") - F.coalesce(F.max(F.when(fits, F.col("reached"))), F.lit(0))).alias("gap"),
        )
    )
    plan = staged(plan.join(cuts, owned, "left").drop("owner", "left"), "source-cuts")
    # One more document closes the gap, the one that ends nearest to the target.
    miss = F.abs(F.col("size") - F.col("gap"))
    closing = (
        sized.withColumnRenamed("source", "owner")
        .join(plan, owned)
        .where(~_before_cut() & (miss < F.col("gap")))
        .groupBy("owner")
        .agg(F.min(F.struct(miss.alias("miss"), "log_key", "id")).alias("nearest"))
        .select("owner", F.struct("nearest.log_key", "nearest.id").alias("closing"))
    )
    return staged(plan.join(closing, owned, "left").drop("owner", "gap"), "mix-plan")


def _before_cut() -> Column:
    """True for the documents whose sizes add up to at most what is left of the budget."""
    cell = _cell(GRIDS[-1])
    on_edge = (cell == F.col("last_cell")) & (F.struct("log_key", "id") <= F.col("last_taken"))
    return F.coalesce((cell < F.col("last_cell")) | on_edge, F.lit(False))


def copies_taken() -> Column:
    """Copies of a document in the mix, from its own columns and its source's plan."""
    closing = F.coalesce(F.struct("log_key", "id") == F.col("closing"), F.lit(False))
    return F.col("epochs") + (_before_cut() | closing).cast("int")


def source_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = (5, 2, 1),
    cap: float = 3.0,
    share: float = 1.0,
    weight: Column | None = None,
    seed: int = 0,
    name: Column | None = None,
) -> DataFrame:
    """How much of each document a mix of the sources takes.

    Returns per input row the id, ``size`` in words, ``source_size``, the source's
    ``target``, ``taken`` (words the mix takes, repeats counted) and ``copies``. ``weight``
    is a column of positive quality weights, by default :func:`quality_weight`. A null
    source is a source of its own; null and empty texts have size 0 and take nothing;
    rows repeated under one id draw the same key, or under one ``name`` if that is given.
    Other columns are ignored.
    """
    columns = drawn(docs, docs[id_col] if name is None else name, source_col, text_col, weight, seed)
    sized = staged(docs.select(F.col(id_col).alias("id"), *columns), "drawn-keys")
    plan = mix_plan(sized, weights, cap, share).withColumnRenamed("source", "owner")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("owner"))).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("size") * copies_taken()).alias("taken"),
        copies_taken().alias("copies"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: ``docs`` with each document repeated as often as the mix takes it.

    Rows are told apart by a key of their own, as ids can be null or repeated; each draws by
    its id and text, so a further run draws alike.
    """
    rows, key = keyed(docs, id_col)
    name = F.xxhash64(F.col(id_col), F.col(text_col))
    taken = source_mix(rows, key, source_col, text_col, name=name, **options).where("copies > 0")
    copies = free_name(rows, "copies")
    repeated = rows.join(staged(taken.select(key, F.col("copies").alias(copies)), "mixed-copies"), key)
    every = free_name(rows, "copy")
    return repeated.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(copies))).alias(every)).drop(every)
