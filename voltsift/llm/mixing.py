"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

1. The budget is split across sources by weight, with each source capped at ``max_repeats`` times its size.
2. Each source's documents are put in seeded order, repeated for up to ``max_repeats`` epochs, and split into blocks.
3. A source's block n has quotient ``target / (2n + 1)``, and the highest quotients get the seats (output slots). Seats
   fill the shards in that order, so each shard has integer quotas and every prefix of the shards is proportional.
   A source whose target is too small for a seat gets one at the end, with its block truncated to that target.
4. Each seat is assigned one of its source's blocks, chosen by the seed. An epoch is exhausted before the next starts.

Only ids and sizes are shuffled, range-partitioned on a hash, so a hot source does not cause skew. Nothing is
collected to the driver per source, so there may be as many sources as documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.functions.draws import hash_to_long
from voltsift.llm.frames import cast_id_to_long, unique_column_name
from voltsift.operators.joins import (
    materialize_lookup,
    broadcast_if_small,
    null_safe_join,
    stack,
)
from voltsift.operators.ordering import with_row_number, with_prefix_sums
from voltsift.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The block size shrinks until a mixture has this many blocks overall and per source, to limit quota rounding error.
_FEWEST_BLOCKS = 16_384
_FEWEST_BLOCKS_PER_SOURCE = 64


@dataclass(frozen=True)
class MixingSettings:
    """``budget`` is a fraction of the total word count. Blocks have ``block_words``, or fewer in a small mixture."""

    budget: float = 1.0
    max_repeats: int = 3
    block_words: int = 1024
    blocks_per_shard: int = 4096
    seed: int = 42


@dataclass(frozen=True)
class MixturePlan:
    """The sampling plan for a mixture.

    - ``documents``: one row per input row, with ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
      ``position``, which is unique among rows with at least one word.
    - ``seats``: one row per output block, with its zero-based ``seat``, ``shard`` and ``source``.
    - ``pieces``: one row per document span in a seat, covering ``n_words`` words starting at ``first_word``.
    """

    documents: DataFrame
    seats: DataFrame
    pieces: DataFrame
    block_words: int

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self.seats.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each, including repeats."""
        totals = self.pieces.groupBy("position", "size").agg(
            F.sum("n_words").alias("taken")
        )
        materialized_totals = materialize(totals, self.documents.count())
        return self.documents.join(
            materialized_totals, ["position", "size"], "left"
        ).fillna(0, "taken")


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = materialize(documents.select("source").distinct(), documents.count())
    ranked = with_row_number(
        sources,
        [F.asc_nulls_last("source")],
        "place",
        first=0,
        about_rows=sources.count(),
    )
    return ranked.select(
        "source",
        F.lit(list(map(float, cycle)))[F.col("place") % len(cycle)].alias("weight"),
    )


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    settings: MixingSettings = MixingSettings(),
) -> MixturePlan:
    """Plan a mixture of ``documents`` (``doc_id``, ``text``, ``source``) using ``weights`` (``source``, ``weight``).

    Null is treated as a regular source, and a source without a positive weight has target zero. Texts that are null or
    have no words have size zero and are never sampled. Null ids and duplicate rows are kept. Quotient ties go to
    the source that sorts first. Other columns are ignored, and empty input gives an empty mixture. The plan is
    deterministic for given rows and settings.
    """
    word_count = (
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )
    doc_sizes = materialize(
        documents.select(
            cast_id_to_long(),
            "source",
            word_count,
            _document_hash(settings).alias("draw"),
        )
    )
    n_rows = doc_sizes.count()
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), n_rows
    )
    n_sources = source_sizes.count()
    sources, total_target = _compute_source_targets(
        source_sizes, n_sources, weights, settings
    )
    block_size = int(
        max(
            1,
            min(
                settings.block_words,
                total_target
                // max(_FEWEST_BLOCKS, _FEWEST_BLOCKS_PER_SOURCE * n_sources),
            ),
        )
    )

    sort_keys = [F.asc_nulls_last("source"), "draw", "doc_id"]
    doc_offsets = with_prefix_sums(
        doc_sizes, sort_keys, {"position": F.col("size")}, n_rows
    )
    doc_layout = materialize(
        null_safe_join(doc_offsets, broadcast_if_small(sources), ["source"]), n_rows
    )
    seats = _select_blocks(
        _allocate_blocks(sources, total_target, n_sources, block_size, settings),
        block_size,
        settings,
    )
    pieces = _split_at_block_boundaries(
        doc_layout, block_size, settings.max_repeats
    ).join(seats, ["source_start", "block"])
    remaining_words = F.col("seat_words") - F.col("offset")
    pieces = pieces.filter(remaining_words > 0).withColumn(
        "n_words", F.least("n_words", remaining_words)
    )
    columns = (
        "shard",
        "seat",
        "source",
        "doc_id",
        "position",
        "size",
        "first_word",
        "n_words",
    )
    return MixturePlan(
        doc_layout.drop("source_start"),
        seats.select("seat", "shard", "source"),
        pieces.select(*columns),
        block_size,
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    settings: MixingSettings = MixingSettings(),
) -> DataFrame:
    """Return the rows of ``documents``, each repeated as many times as the mixture samples it.

    Texts are never split: the few partially sampled documents per source are rounded to the nearest number of
    copies, but every source in the mixture keeps at least one. See :func:`plan_mixture` for edge cases.
    """
    grouped = (
        plan_mixture(documents, weights, settings)
        .taken()
        .filter("size > 0")
        .groupBy("source", "doc_id", "draw")
    )
    sample_rates = grouped.agg((F.sum("taken") / F.sum("size")).alias("share")).filter(
        "share > 0"
    )
    sample_rates = materialize(sample_rates, documents.count())
    top_per_source = (
        sample_rates.groupBy("source")
        .agg(F.max(F.struct("share", "doc_id", "draw")).alias("row"))
        .select("row.*")
    )
    selected = (
        sample_rates.drop("source")
        .filter("share >= 0.5")
        .unionByName(top_per_source.filter("share < 0.5"))
    )
    copy_counts = selected.select(
        "doc_id",
        "draw",
        F.greatest(F.round("share").cast("int"), F.lit(1)).alias("copies"),
    )
    temp_col = unique_column_name(documents, "listed")
    lookup = materialize_lookup(
        copy_counts.select(F.struct("*").alias(temp_col)), documents.count()
    )
    entry = F.col(temp_col)
    joined = documents.join(
        lookup,
        F.col("doc_id").eqNullSafe(entry["doc_id"])
        & (_document_hash(settings) == entry["draw"]),
    )
    return joined.withColumn(
        temp_col, F.explode(F.sequence(F.lit(1), entry["copies"]))
    ).drop(temp_col)


def _document_hash(settings: MixingSettings) -> Column:
    return hash_to_long(["doc_id", "source", "text"], settings.seed)


def _compute_source_targets(
    source_sizes: DataFrame,
    n_sources: int,
    weights: DataFrame,
    settings: MixingSettings,
) -> tuple[DataFrame, float]:
    """Return ``source_sizes`` with each source's ``target`` and starting word offset, and the sum of the targets.

    Uses water-filling: the words per unit of weight increase until capped sources leave no budget to redistribute.
    """
    assigned = stack(
        source_sizes,
        weights.filter("weight > 0").select("source", F.col("weight").cast("double")),
    )
    merged = assigned.groupBy("source").agg(
        *[F.max(name).alias(name) for name in ("source_size", "weight")]
    )
    weighted = materialize(
        merged.filter("source_size IS NOT NULL").fillna(0.0, "weight"), n_sources
    )
    prefix_sum_cols = {"source_start": F.col("source_size")}
    source_offsets = with_prefix_sums(
        weighted, [F.asc_nulls_last("source")], prefix_sum_cols, n_sources
    )
    sources = materialize(source_offsets, n_sources)

    max_words = F.col("source_size") * settings.max_repeats
    weight = F.col("weight")
    rate, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (max_words <= weight * rate)
        sum_exprs = [
            F.col("source_size"),
            is_capped.cast("int"),
            F.when(is_capped, max_words),
            F.when(~is_capped, weight),
        ]
        total_words, n_capped, assigned, uncapped_weight = sources.agg(
            *[F.zeroifnull(F.sum(x)) for x in sum_exprs]
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        rate = max(rate, (settings.budget * total_words - assigned) / uncapped_weight)
        prev_n_capped = n_capped
    targets = sources.withColumn(
        "target", F.least(weight * rate, max_words.cast("double"))
    ).drop("weight")
    return targets, assigned + rate * uncapped_weight


def _allocate_blocks(
    sources: DataFrame,
    total_target: float,
    n_sources: int,
    block_size: int,
    settings: MixingSettings,
) -> DataFrame:
    """Return one row per allocated block, with its ``seat``, ``seat_words``, ``shard`` and per-source ``number``."""
    n_seats = round(total_target / block_size)
    # Rounding costs each source at most half a seat, so its share of n_seats + n_sources / 2 bounds its allocation.
    max_seats = F.floor(
        F.col("target") * ((n_seats + n_sources / 2) / max(total_target, 1)) + 1
    )
    available_blocks = _ceil_div(
        F.col("source_size") * settings.max_repeats, block_size
    )
    batch_starts = F.sequence(
        F.lit(0),
        F.least(max_seats, available_blocks) - 1,
        F.lit(settings.blocks_per_shard),
    )
    batches = sources.filter("target > 0").withColumn("first", F.explode(batch_starts))
    batches = materialize(batches.repartition("source_start", "first"), n_seats)
    batch_end = (
        F.least(max_seats, available_blocks, F.col("first") + settings.blocks_per_shard)
        - 1
    )
    candidates = batches.withColumn(
        "number", F.explode(F.sequence("first", batch_end))
    ).drop("first")
    candidates = candidates.withColumn(
        "quotient", F.col("target") / (2 * F.col("number") + 1)
    )
    sort_keys = [F.desc("quotient"), "source_start"]
    is_allocated = F.col("seat") < n_seats
    ranked = with_row_number(candidates, sort_keys, "seat", first=0, about_rows=n_seats)
    seats = ranked.filter(is_allocated).withColumn("seat_words", F.lit(block_size))
    unallocated = materialize(
        ranked.filter(~is_allocated & (F.col("number") == 0)).drop("seat"), n_sources
    )
    if n_unallocated := unallocated.count():
        extra_seats = with_row_number(
            unallocated, sort_keys, "seat", first=n_seats, about_rows=n_unallocated
        )
        seats = seats.unionByName(
            extra_seats.withColumn(
                "seat_words", F.least(F.ceil("target"), F.lit(block_size))
            )
        )
    return seats.withColumn(
        "shard", _floor_div(F.col("seat"), settings.blocks_per_shard)
    )


def _select_blocks(
    seats: DataFrame, block_size: int, settings: MixingSettings
) -> DataFrame:
    """Add ``block``. A source's seats take each epoch's blocks in order from a seeded offset, wrapping around."""
    number = F.col("number")
    source_size = F.col("source_size")
    seats = seats.withColumn("lap", _floor_div(number * block_size, source_size))
    start = _ceil_div(F.col("lap") * source_size, block_size)
    stop = F.least(
        _ceil_div((F.col("lap") + 1) * source_size, block_size),
        _floor_div(source_size * settings.max_repeats, block_size),
    )
    offset = F.shiftrightunsigned(hash_to_long(["source", "lap"], settings.seed), 2)
    return seats.withColumn(
        "block",
        F.when(number < stop, start + (number + offset) % (stop - start)).otherwise(
            number
        ),
    )


def _split_at_block_boundaries(
    doc_layout: DataFrame, block_size: int, n_epochs: int
) -> DataFrame:
    """Repeat each document per epoch and split it at block boundaries. ``offset`` is a piece's start in its block."""
    repeated = doc_layout.filter("size > 0 AND target > 0").withColumn(
        "lap", F.explode(F.sequence(F.lit(0), F.lit(n_epochs - 1)))
    )
    doc_start = (
        F.col("lap") * F.col("source_size") + F.col("position") - F.col("source_start")
    )
    doc_end = doc_start + F.col("size")
    doc_blocks = repeated.withColumn(
        "block",
        F.explode(
            F.sequence(
                _floor_div(doc_start, block_size), _floor_div(doc_end - 1, block_size)
            )
        ),
    )
    piece_start = F.greatest(doc_start, F.col("block") * block_size)
    piece_end = F.least(doc_end, (F.col("block") + 1) * block_size)
    span_cols = (
        (piece_start - doc_start).alias("first_word"),
        (piece_end - piece_start).alias("n_words"),
    )
    offset = (piece_start % block_size).alias("offset")
    return doc_blocks.select(
        "source_start", "block", offset, "doc_id", "position", "size", *span_cols
    )


def _floor_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return _floor_div(dividend + (divisor - 1), divisor)
