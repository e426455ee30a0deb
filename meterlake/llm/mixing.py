"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source is repeated for as many full epochs as fit in its target. To fill the remainder, every
document gets an exponential random key divided by its quality, and documents are selected in key
order until their cumulative word count reaches the target. This is weighted sampling without
replacement (Efraimidis and Spirakis, 2006).

Only sizes and keys are sorted, and range partitioning spreads a skewed source over many tasks. The
result is one cutoff key per source, so the text itself is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.columns import unique_column_name, word_count
from meterlake.llm.staging import stored, workspace
from meterlake.operators.running import running_totals
from meterlake.operators.skew import broadcast_if_small

# Quality scores are clamped to this range so that every sampling key is finite and positive.
_QUALITY_RANGE = (1e-12, 1e12)

# A text with one markup symbol per 20 characters scores half as high as plain prose.
_SYMBOL_PENALTY = 20


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_epochs: float,
    max_epochs: float,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``total_epochs`` times the corpus word count is split across sources in proportion
    to ``weights`` (``source``, ``weight``). Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed by weight. Each source ends up within half a
    document of its target. ``quality`` is the per-document sampling weight and defaults to
    :func:`prose_quality`.

    Returns each row of ``docs`` with ``size`` (word count), ``source_size``, ``target`` and
    ``copies``. Existing columns with those names are overwritten; all others are preserved. The
    result is deterministic for given rows and ``seed``, regardless of row order or partitioning.

    A null source is treated as its own source. A source without a positive weight gets a target of
    zero. Null text has size 0. Documents with null, NaN or non-positive quality are sampled last.
    Rows with the same id, text and quality share a sampling key and are sampled as one document.
    """
    if total_epochs < 0 or max_epochs < 0:
        raise ValueError("total_epochs and max_epochs must not be negative")
    sampling_key = _sampling_key(
        prose_quality("text") if quality is None else quality, seed
    )

    with workspace(docs.sparkSession) as store:
        sizes_by_key = store(
            docs.groupBy(
                _source_join_key().alias("pool"), sampling_key.alias("key")
            ).agg(F.sum(word_count("text")).alias("size"))
        )
        sources = store(_source_sizes_and_weights(sizes_by_key, weights))
        source_count = sources.count()
        targets = _with_targets(sources, total_epochs, max_epochs)
        cutoffs = (
            running_totals(sizes_by_key, ["pool"], "key", ["size"])
            .join(broadcast_if_small(targets, source_count), "pool")
            .filter("size_so_far - size / 2 < target - epochs * source_size")
            .groupBy("pool")
            .agg(F.max("key").alias("cutoff"))
        )
        plans = stored(targets.join(cutoffs, "pool", "left"))

    plan_col_name = unique_column_name(docs, "plan")
    plans = plans.select(F.struct("*").alias(plan_col_name))
    plan = F.col(plan_col_name)
    is_sampled = F.coalesce(sampling_key <= plan["cutoff"], F.lit(False))
    return (
        docs.join(
            broadcast_if_small(plans, source_count), _source_join_key() == plan["pool"]
        )
        .withColumns(
            {
                "size": word_count("text"),
                "source_size": plan["source_size"],
                "target": plan["target"],
                "copies": plan["epochs"] + is_sampled.cast("long"),
            }
        )
        .drop(plan_col_name)
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the :func:`mix_sources` output ``copies`` times."""
    copy_col_name = unique_column_name(mixed, "copy")
    copies = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    return mixed.withColumn(copy_col_name, F.explode(copies)).drop(copy_col_name)


def cycling_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    sort_key = F.struct(F.isnull("source").alias("unnamed"), "source")
    rank_input = sources.select(
        "source", sort_key.alias("order"), F.lit(1).alias("rank")
    )
    ranked = running_totals(rank_input, [], "order", ["rank"])
    idx = F.pmod(F.col("rank_so_far") - 1, F.lit(len(cycle))).cast("int")
    return ranked.select(
        "source", F.lit([float(weight) for weight in cycle])[idx].alias("weight")
    )


def prose_quality(text: Column | str) -> Column:
    """Return a cheap quality score from 0 to 1 that decreases with the markup symbol ratio."""
    symbol_ratio = F.try_divide(
        F.regexp_count(text, F.lit("[#*$%&|<>]")), F.length(text)
    )
    return 1 / (1 + _SYMBOL_PENALTY * symbol_ratio)


def _source_join_key() -> Column:
    """Return ``source`` as a null-safe join key."""
    return F.struct("source")


def _sampling_key(quality: Column, seed: int) -> Column:
    """Return an exponential random key with rate ``quality``, deterministic across task retries."""
    random_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    uniform = (random_bits + 0.5) / float(1 << 52)
    min_rate, max_rate = map(F.lit, _QUALITY_RANGE)
    rate = F.least(
        F.greatest(F.nanvl(quality.cast("double"), min_rate), min_rate), max_rate
    )
    return -F.log(uniform) / rate


def _source_sizes_and_weights(sizes_by_key: DataFrame, weights: DataFrame) -> DataFrame:
    valid = weights.filter((F.col("weight") > 0) & (F.col("weight") < float("inf")))
    by_source = valid.groupBy(_source_join_key().alias("pool")).agg(
        F.max("weight").alias("weight")
    )
    return (
        sizes_by_key.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .join(by_source, "pool", "left")
        .withColumn("weight", F.zeroifnull("weight").cast("double"))
    )


def _with_targets(
    sources: DataFrame, total_epochs: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` word count and the number of full ``epochs`` that fit in it."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.when(weight > 0, size * float(max_epochs)).otherwise(0.0)
    # Water-filling: each pass caps more sources and raises the words per unit weight for the rest.
    rate, allocation = 0.0, F.lit(0.0)
    while True:
        is_capped = cap <= allocation
        capped_size = F.sum(F.when(is_capped & (weight > 0), size).otherwise(0))
        budget, uncapped_weight = sources.agg(
            total_epochs * F.sum(size) - max_epochs * capped_size,
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or budget / uncapped_weight <= rate:
            break
        rate = budget / uncapped_weight
        allocation = weight * float(budget) / uncapped_weight
    target = F.least(cap, allocation)
    epochs = F.zeroifnull(F.floor(F.try_divide(target, size)))
    return sources.select("pool", size, target.alias("target"), epochs.alias("epochs"))
