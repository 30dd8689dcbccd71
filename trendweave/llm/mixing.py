"""Mixing sources to target weights, with a limit on how often any document repeats. Built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendweave.llm.tasks import broadcast_if_small
from trendweave.llm.words import WORD_PATTERN
from trendweave.operators.relational import with_running_total
from trendweave.runtime import checkpoint

_MIN_BLOCK_SIZE = 128


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def word_sizes(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Each document's ``id``, ``source`` and ``size`` in words, 0 for a null text. The texts are read once."""
    size = word_count(text_column).alias("size")
    return checkpoint(
        documents.select(
            F.col(id_column).alias("id"), F.col(source_column).alias("source"), size
        )
    )


@dataclass(frozen=True)
class SeededShuffle:
    """A seeded order of the rows. Those of an id that is ``repeated`` in its source each get their own place."""

    seed: int
    repeated: DataFrame | None = None

    @classmethod
    def over(cls, sizes: DataFrame, seed: int) -> SeededShuffle:
        lots = (
            cls(seed)
            .drawn(sizes, "id", "source", F.col("size"))
            .groupBy("key", "draw")
            .count()
        )
        repeated = checkpoint(lots.filter("count > 1").drop("count"))
        return cls(seed, None if repeated.isEmpty() else broadcast_if_small(repeated))

    def drawn(
        self, rows: DataFrame, id_column: str, source_column: str, size: Column
    ) -> DataFrame:
        """Each ``row`` with its source's ``key`` and its ``draw``, which is evenly spread from 0 to 2**63."""
        size = F.zeroifnull(size).cast("long").alias("size")
        keyed = rows.select(
            F.struct("*").alias("row"),
            _null_safe_key(source_column),
            _hash_draw(F.lit(self.seed), id_column),
            size,
        )
        if self.repeated is None:
            return keyed.drop("size")
        lone, repeats = (
            keyed.join(self.repeated, ["key", "draw"], how)
            for how in ("left_anti", "left_semi")
        )
        placed = checkpoint(
            repeats.withColumns(
                {"place": F.monotonically_increasing_id(), "one": F.lit(1)}
            )
        )
        numbered = with_running_total(placed, ["key", "draw", "size"], "place", "one")
        return lone.drop("size").unionByName(
            numbered.select("row", "key", _hash_draw("draw", "size", "below"))
        )


@dataclass(frozen=True)
class Mix:
    """How often each document occurs in a mix. ``sources`` decides that with one row per source."""

    sources: DataFrame
    lottery: SeededShuffle

    def allocate(self, sizes: DataFrame) -> DataFrame:
        """Per document: ``id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``."""
        joined = self._with_copies(
            self.lottery.drawn(sizes, "id", "source", F.col("size"))
        )
        taken = (F.col("copies") * F.col("row.size")).alias("taken")
        return joined.select(
            "row.id", "row.source", "row.size", "source_size", "target", "copies", taken
        )

    def apply(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        source_column: str = "source",
        size: Column | None = None,
    ) -> DataFrame:
        """The mix itself: each row, unchanged, as many times as it is taken.

        Args:
            size: What the mix was planned on, if not the words of ``text``. Only repeated ids need it.
        """
        drawn = self.lottery.drawn(
            documents,
            id_column,
            source_column,
            word_count("text") if size is None else size,
        )
        copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return self._with_copies(drawn).select("row", copies).select("row.*")

    def _with_copies(self, drawn: DataFrame) -> DataFrame:
        once_more = (F.col("draw") <= F.col("last_draw")) != F.array_contains(
            "exceptions", F.col("draw")
        )
        copies = F.col("epochs") + F.when(once_more, 1).otherwise(0)
        return drawn.join(self.sources, "key").withColumn("copies", copies.cast("int"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Share ``budget`` times the corpus's size among the sources by weight, and choose the documents.

    No source's target exceeds ``max_epochs`` times its size; the excess goes to the other sources by
    weight until none is above. Every document is taken once per whole epoch of its source. For the
    fraction left, documents are taken whole in a seeded random order while they fit. The gap is then
    filled with later ones, or else the next one is taken too and earlier ones are given back, whichever
    comes nearer. A source thus misses its target by at most half its largest document, and usually by
    far less. The choice depends only on ids, sizes and the seed.

    A null source is a source like any other. One with no weight, or a null or negative one, gets
    nothing. If the limits leave no room for the budget, the mix is smaller. A null size is 0. Rows that
    share an id, be it null, are each drawn by themselves; if they tie in size too, in their order in
    the input. An empty table gives an empty mix.

    Args:
        sizes: ``id``, ``source`` and ``size`` in any unit, as from ``word_sizes``.
        weights: ``source`` and ``weight``. The weights of a repeated source add up.
    """
    lottery = SeededShuffle.over(sizes, seed)
    size = F.zeroifnull("row.size").alias("size")
    documents = lottery.drawn(sizes, "id", "source", F.col("size")).select(
        "key", "draw", size
    )
    blocks = F.ceil(F.least(F.count("*") / _MIN_BLOCK_SIZE, F.sqrt(F.count("*"))))
    totals = documents.groupBy("key").agg(
        F.sum("size").alias("source_size"), blocks.alias("blocks")
    )
    weighed = totals.join(
        weights.groupBy(_null_safe_key("source")).agg(F.sum("weight").alias("weight")),
        "key",
        "left",
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = checkpoint(
        weighed.withColumns(
            {"weight": weight, "limit": F.col("source_size") * float(max_epochs)}
        )
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = (
        sources.withColumn(
            "target",
            F.least("limit", F.col("weight") * _compute_water_level(sources, budget)),
        )
        .withColumn("epochs", epochs)
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    fractions = _plan_fractional_epochs(
        documents, targets.filter(F.col("rest") > 0).select("key", "blocks", "rest")
    )
    plan = targets.select("key", "source_size", "target", "epochs").join(
        fractions, "key", "left"
    )
    return Mix(broadcast_if_small(checkpoint(plan)), lottery)


def _null_safe_key(source: str) -> Column:
    """The source in a struct, so that a null one joins too."""
    return F.struct(F.col(source).alias("source")).alias("key")


def _hash_draw(*columns: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 1).alias("draw")


def _compute_water_level(sources: DataFrame, budget: float) -> float:
    """The size per unit of weight that the sources below their limit get. It rises until no more reach theirs."""
    level = 0.0
    while True:
        is_full = F.col("limit") <= F.col("weight") * level
        corpus, in_full, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_full, F.col("limit"))),
            F.sum(F.when(~is_full, F.col("weight"))),
        ).first()
        raised = (
            (budget * corpus - (in_full or 0)) / open_weight if open_weight else level
        )
        if raised <= level:
            return level
        level = raised


def _plan_fractional_epochs(documents: DataFrame, rests: DataFrame) -> DataFrame:
    """Per source, the ``last_draw`` that is taken for its ``rest``, and the ``exceptions`` on either side of it.

    Draws are totalled in blocks, and only the block in which the rest runs out is looked at one by
    one. A task therefore orders about the square root of a source's documents, however large it is.
    """
    width = F.expr(f"{2**63 - 1} div blocks")
    block_start = F.col("draw") - F.col("draw") % width
    in_blocks = documents.join(broadcast_if_small(rests), "key").withColumn(
        "block", block_start
    )
    through_block = F.sum("size").over(Window.partitionBy("key").orderBy("block"))
    last_blocks = checkpoint(
        in_blocks.groupBy("key", "rest", "block")
        .agg(F.sum("size").alias("size"))
        .withColumn("room", F.col("rest") - (through_block - F.col("size")))
        .filter((F.col("room") > 0) & (F.col("room") <= F.col("size")))
        .select("key", "block", "room")
    )

    source = Window.partitionBy("key")
    fits = F.col("through") <= F.col("room")
    gap = F.col("gap")
    document = F.when(F.col("size") > 0, F.struct("draw", "size"))
    cuts = (
        in_blocks.join(broadcast_if_small(last_blocks), ["key", "block"])
        .groupBy("key", "block", "room", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("through", F.sum("size").over(source.orderBy("draw")))
        .withColumn(
            "gap",
            F.col("room")
            - F.max(F.when(fits, F.col("through")).otherwise(0)).over(source),
        )
        .groupBy("key", "gap")
        .agg(
            F.max(F.when(fits, F.col("draw")).otherwise(F.col("block") - 1)).alias(
                "last_draw"
            ),
            F.sort_array(F.collect_list(F.when(fits, document)), asc=False).alias(
                "earlier"
            ),
            F.sort_array(F.collect_list(F.when(~fits, document))).alias("later"),
        )
    )
    following = F.get("later", 0)
    filled = _fill_remaining_gap(F.col("later"), gap).withField(
        "last_draw", F.col("last_draw")
    )
    given_back = _fill_remaining_gap(
        F.col("earlier"), following["size"] - gap
    ).withField("last_draw", following["draw"])
    nearer = F.least(filled, F.when(following.isNotNull(), given_back)).alias("nearer")
    return cuts.select("key", nearer).select(
        "key", "nearer.last_draw", "nearer.exceptions"
    )


def _fill_remaining_gap(documents: Column, gap: Column) -> Column:
    """The ``miss`` after the ``exceptions``: those that fit the gap in turn, and the smallest other if it helps."""

    def consider(state: Column, document: Column) -> Column:
        taken = state.withField("gap", state["gap"] - document["size"])
        taken = taken.withField(
            "draws", F.array_append(state["draws"], document["draw"])
        )
        spare = F.least(
            state["spare"],
            F.struct(document["size"].alias("size"), document["draw"].alias("draw")),
        )
        return F.when(document["size"] <= state["gap"], taken).otherwise(
            state.withField("spare", spare)
        )

    def close(state: Column) -> Column:
        overshoot = state["spare"]["size"] - state["gap"]
        with_spare = F.when(
            overshoot < state["gap"],
            F.array_append(state["draws"], state["spare"]["draw"]),
        )
        exceptions = with_spare.otherwise(state["draws"]).alias("exceptions")
        return F.struct(F.least(state["gap"], overshoot).alias("miss"), exceptions)

    kinds = "struct<gap: double, draws: array<long>, spare: struct<size: double, draw: long>>"
    return F.aggregate(
        documents, F.struct(gap, F.array(), F.lit(None)).cast(kinds), consider, close
    )
