"""Mixing sources to target weights by entropy balancing.

Each document gets a rate: how often it is expected to appear in the mix. Among all rates that give every
source its target number of words and exceed no cap, the chosen ones are closest, in relative entropy, to
taking each document once. They have the form ``min(cap, exp(tilt * size))``, with one tilt per source, and
Newton's method finds the tilts on the convex dual. The rates are then rounded into whole copies.

Everything here is built-in functions. Only sizes are shuffled, and they are added up within tasks first.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    nullif,
    pmod,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loadloom.llm.documents import word_count
from loadloom.operators.joins import fits_broadcast, lookup_join, salted_join
from loadloom.operators.projection import make_unique_column_name, with_column_once
from loadloom.operators.ranking import with_row_number
from loadloom.sources.scratch import materialize

TOLERANCE = 1e-7
MAX_NEWTON_STEPS = 200
DOCUMENTS_PER_BUCKET = 100_000
MIN_BUCKETS = 256
_UNIFORM_STEPS = 1 << 52


@dataclass(frozen=True)
class MixConfig:
    """The mix has ``budget`` times the words of the corpus, and no document more than ``max_copies`` times."""

    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0


def _source_key() -> Column:
    """The source inside a struct, so that null is a source like any other in joins."""
    return struct(col("source").alias("source")).alias("key")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words, computed once for all the passes that follow."""
    return materialize(docs.select("doc_id", "source", word_count().alias("size")))


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: the sources in code point order, null last, take the pattern's weights in turn."""
    ranked = with_row_number(
        sizes.select("source").distinct(), "rank", [asc_nulls_last("source")]
    )
    weights = array(*(lit(float(weight)) for weight in pattern))
    return ranked.select(
        "source",
        get(weights, ((col("rank") - 1) % len(pattern)).cast("int")).alias("weight"),
    )


def compute_source_targets(
    histogram: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Share the budget by weight. A target stops at the source's cap, and the excess is shared again."""
    cap = col("source_size") * float(recipe.max_copies)
    weight = col("weight")
    given = weights.groupBy(_source_key()).agg(
        F.max(nanvl(weight.cast("double"), lit(0.0))).alias("weight")
    )
    sources = materialize(
        histogram.groupBy("key")
        .agg(
            F.sum(col("size") * col("documents")).alias("source_size"),
            F.sum("documents").alias("source_documents"),
            F.min(nullif("size", lit(0))).alias("smallest"),
        )
        .join(given, "key", "left")
        .withColumn("weight", greatest(weight, lit(0.0)))
    )
    level, n_capped = 0.0, None
    while True:
        is_capped = weight * level >= cap
        left_over = recipe.budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        now_capped, next_level = sources.agg(
            count_if(is_capped), try_divide(left_over, F.sum(when(~is_capped, weight)))
        ).first()
        if now_capped == n_capped or next_level is None:
            return sources.withColumn("target", least(cap, weight * level)).drop(
                "weight"
            )
        level = max(level, next_level)
        n_capped = now_capped


def _sampling_rate(recipe: MixConfig) -> Column:
    """A document's rate, from its ``size`` and its source's ``target`` and ``tilt``."""
    tilted = least(exp(col("tilt") * col("size")), lit(float(recipe.max_copies)))
    return when(col("target") > 0, tilted).otherwise(0.0)


def _newton_step(
    sizes_with_state: DataFrame, state_columns: list[str], recipe: MixConfig
) -> DataFrame:
    """Each source's next ``tilt``, its narrowed bracket from ``low`` to ``high``, and whether it is ``solved``."""
    tilt = col("tilt")
    size = col("size").cast("double")
    words = col("documents") * size * _sampling_rate(recipe)
    derivatives = sizes_with_state.groupBy(state_columns).agg(
        (F.sum(words) - col("target")).alias("gradient"),
        F.sum(when(_sampling_rate(recipe) < recipe.max_copies, words * size)).alias(
            "curvature"
        ),
    )
    gradient = col("gradient")
    solved = F.abs(gradient) <= TOLERANCE * col("target")
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton = tilt - try_divide(gradient, col("curvature"))
    next_tilt = (
        when(solved, tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    return derivatives.withColumns(
        {"solved": solved, "tilt": next_tilt, "low": low, "high": high}
    )


def solve_tilts(
    histogram: DataFrame, targets: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Add to each source the ``tilt`` at which its expected words equal its target.

    The gradient of the dual is the expected words less the target, and its Hessian is diagonal, so one aggregation
    gives all sources their Newton step. A step that would leave the bracket around the solution bisects it instead.
    """
    ratio = try_divide("target", "source_size")
    furthest = coalesce((1 + TOLERANCE) * log(ratio) / col("smallest"), lit(0.0))
    first_tilt = when(ratio >= recipe.max_copies, furthest).otherwise(0.0)
    bracket = {
        "low": least(2 * furthest, lit(0.0)),
        "high": greatest(2 * furthest, lit(0.0)),
    }
    state = materialize(targets.withColumns({"tilt": first_tilt, **bracket}))
    columns = state.columns
    is_small = fits_broadcast(state)
    for _ in range(MAX_NEWTON_STEPS):
        if is_small:
            joined = histogram.join(broadcast(state), "key")
        else:
            joined = salted_join(histogram, state, ["key"], spread_by="size")
        state = materialize(_newton_step(joined, columns, recipe))
        if state.filter(~col("solved")).count() == 0:
            return state.select(*targets.columns, "tilt")
    raise ArithmeticError(f"The tilts did not converge in {MAX_NEWTON_STEPS} steps")


def _with_priority(rated: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add ``rate`` and a ``priority`` from 0 to 1, which tends to be lower the larger the rate's fraction is.

    Rounding up the documents with the lowest priorities is Pareto sampling (Rosén, 1997).
    """
    draw = (
        pmod(xxhash64("doc_id", "size", lit(recipe.seed)), lit(_UNIFORM_STEPS)) + 0.5
    ) / _UNIFORM_STEPS
    fraction = col("rate") - floor("rate")
    priority = when(
        fraction > 0,
        draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw)),
    )
    return rated.withColumn("rate", _sampling_rate(recipe)).withColumn(
        "priority", priority
    )


def _compute_rounding_thresholds(
    sizes: DataFrame, tilts: DataFrame, recipe: MixConfig
) -> DataFrame:
    """For each source, the priority below which rounding up brings its words nearest to the target.

    Sums over buckets of priorities show in which bucket the target is reached; only that one is sorted.
    """
    most_documents = tilts.agg(F.max("source_documents")).first()[0] or 0
    n_buckets = max(MIN_BUCKETS, math.ceil(most_documents / DOCUMENTS_PER_BUCKET))
    rated = _with_priority(
        lookup_join(sizes, tilts, ["key"], spread_by="doc_id"), recipe
    )
    rated = rated.withColumn("bucket", floor(col("priority") * n_buckets))

    of_source = Window.partitionBy("key")
    optional = when(col("bucket").isNotNull(), col("words")).otherwise(0)
    taken_before = (
        F.sum("certain").over(of_source)
        + F.sum(optional).over(of_source.orderBy("bucket"))
        - optional
    )
    reaching = (
        rated.groupBy("key", "target", "bucket")
        .agg(
            F.sum("size").alias("words"),
            F.sum(floor("rate") * col("size")).alias("certain"),
        )
        .withColumn("wanted", col("target") - taken_before)
        .filter(col("bucket").isNotNull() & (col("wanted") > 0))
        .groupBy("key")
        .agg(F.max("bucket").alias("bucket"), F.min("wanted").alias("wanted"))
    )
    overshoots = F.sum("words").over(of_source.orderBy("priority")) - col(
        "words"
    ) / 2 > col("wanted")
    return (
        lookup_join(rated, reaching, ["key", "bucket"], spread_by="doc_id")
        .groupBy("key", "bucket", "wanted", "priority")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "cut",
            when(overshoots, col("priority")).otherwise(
                (col("bucket") + 1) / n_buckets
            ),
        )
        .groupBy("key")
        .agg(F.min("cut").alias("cut"))
    )


@dataclass(frozen=True)
class Mix:
    """A solved mix: for each source its ``source_size``, ``target``, ``tilt`` and rounding ``cut``."""

    sources: DataFrame
    recipe: MixConfig

    @classmethod
    def solve(
        cls, sizes: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
    ) -> "Mix":
        """Balance a table of :func:`document_sizes` to a table of ``source`` and ``weight``.

        Null is a source like any other. A source without a positive weight or without words has a target of 0 and
        gives nothing. If the caps do not add up to the budget, the mix stays below it. Each source's words miss its
        target by at most half of one of its documents. Reruns agree, whatever the order of the rows.
        """
        sizes = sizes.select("doc_id", _source_key(), "size")
        histogram = materialize(
            sizes.groupBy("key", "size").agg(count("*").alias("documents"))
        )
        tilts = solve_tilts(
            histogram, compute_source_targets(histogram, weights, recipe), recipe
        )
        sources = tilts.join(
            _compute_rounding_thresholds(sizes, tilts, recipe), "key", "left"
        )
        return cls(
            sources.select("key", "source_size", "target", "tilt", "cut"), recipe
        )

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        rated = _with_priority(
            lookup_join(rows, self.sources, ["key"], spread_by="doc_id"), self.recipe
        )
        return rated.withColumn(
            "copies", floor("rate") + when(col("priority") < col("cut"), 1).otherwise(0)
        )

    def copies(self, sizes: DataFrame) -> DataFrame:
        """Each row of :func:`document_sizes` with ``source_size``, ``target``, ``rate`` and ``copies``.

        A null or empty text has size 0 and, if its source is used at all, one copy. Rows with the same id and
        size are rounded alike, and count as one document in how near the target is met. A null id is an id
        like any other, a very long document is taken whole or not at all, and no rows give no rows.
        """
        rows = self._with_copies(
            sizes.select("doc_id", "source", _source_key(), "size")
        )
        return rows.select(
            "doc_id", "source", "size", "source_size", "target", "rate", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Each document as often as it has :meth:`copies`, with all its columns and a ``copy_no`` from 0.

        If the documents have a column of that name already, the new one gets an underscore in front.
        """
        rows = docs.select(
            "doc_id", _source_key(), "text", struct("*").alias("document")
        )
        repeats = posexplode(array_repeat(lit(True), col("copies").cast("int"))).alias(
            "copy_no", "repeat"
        )
        repeated = self._with_copies(
            with_column_once(rows, "size", word_count())
        ).select("document", repeats)
        return repeated.select(
            "document.*", col("copy_no").alias(make_unique_column_name("copy_no", docs))
        )
