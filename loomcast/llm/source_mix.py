"""Sampling a corpus to target token shares by source, language and topic.

Iterative proportional fitting rakes the token weights of the cells (source,
language, topic) until their totals match every target marginal; a document is
then kept with the probability of its cell. Cells and their factors stay in
DataFrames, so the number of sources isn't limited.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

OTHER = "(other)"
# Topics by terms that name them; a text takes the first whose term it holds.
TOPIC_TERMS: dict[str, list[str]] = {
    "licences": ["icense", "opyright"],
    "contacts": ["@"],
    "tables": [" | "],
}
# Target token shares of each axis: shares of named groups, or one number, the power
# that natural shares are raised to (below 1 it lifts small groups). Groups that
# aren't named keep their own proportions and share what the named ones leave.
Target = Mapping[str, float] | float
TARGETS: dict[str, Target] = {
    "source": 0.7,
    "lang": {"en": 0.57, "de": 0.16, "fr": 0.16, "es": 0.11},
    "topic": 0.9,
}
# Shares that groups out of reach may miss together for any gain in sample size, and
# how many times larger the sample must get if they miss more.
SMALL_MISS = 0.01
WORTH = 8
SWEEPS = 40
TOLERANCE = 1e-7
# Up to this many cells are sent to every task.
BROADCAST_CELLS = 50_000


def topic_of(text: Column, terms: Mapping[str, list[str]] = TOPIC_TERMS) -> Column:
    """Name of the first topic with a term in the text; ``general`` without any."""
    found = F.lit("general")
    for topic, words in reversed(terms.items()):
        hit = F.lit(False)
        for word in words:
            hit = hit | F.contains(text, F.lit(word))
        found = F.when(hit, F.lit(topic)).otherwise(found)
    return found


def token_count(text: Column) -> Column:
    """Words of a text, as one more than its spaces and line breaks; 0 for null and
    empty texts."""
    size = F.octet_length(text)
    gaps = 2 * size - sum(F.octet_length(F.replace(text, F.lit(gap), F.lit(""))) for gap in (" ", "\n"))
    return F.when(F.coalesce(size, F.lit(0)) == 0, 0).otherwise(gaps + 1)


def wanted_shares(groups: DataFrame, axis: str, target: Target) -> DataFrame:
    """Adds ``share``, the target share of each group. Named groups without tokens
    give theirs to the others in proportion."""
    if not isinstance(target, Mapping):
        raised = F.pow("own", F.lit(float(target)))
        return groups.withColumn("share", raised / F.lit(groups.agg(F.sum(raised)).first()[0]))
    own = {r[0]: r[1] for r in groups.select(axis, "own").collect()}
    listed = {g: target[g] for g in own if g in target}
    left = (max(1 - sum(target.values()), 0.0) or own[OTHER] / sum(own.values())) if OTHER in own else 0.0
    left = left if sum(listed.values()) else 1.0
    share = F.lit(left)
    for group, part in listed.items():
        share = F.when(F.col(axis) == group, (1 - left) * part / (sum(listed.values()) or 1)).otherwise(share)
    return groups.withColumn("share", share)


def reachable_level(groups: DataFrame) -> float:
    """Tokens of the sample at which the groups are given their shares. A group with
    fewer tokens than its share of that is out of reach.

    The first choice is the largest sample without such groups. A larger one is taken
    if its groups out of reach miss up to ``SMALL_MISS`` of all shares, or if it holds
    over ``WORTH`` times as many tokens.
    """
    ratio = F.col("own") / F.col("share")
    # The logarithm bounds the number of steps, whatever the number of groups.
    steps = (groups.where("share > 0").groupBy(F.floor(F.log2(ratio) * 8).alias("step"))
             .agg(F.sum("own"), F.sum("share"), F.min(ratio)).orderBy("step").collect())
    best = found = short = 0.0
    share = sum(r[2] for r in steps)
    for _, tokens, part, level in steps:
        size = short + level * share
        worth = size if 1 - size / level <= SMALL_MISS else size / WORTH
        if worth > best * (1 + 1e-9):
            best, found = worth, level
        short, share = short + tokens, share - part
    return found


def fit_cells(cells: DataFrame, targets: Mapping[str, Target]) -> DataFrame:
    """Cells with ``chance``, the probability to keep their documents, by iterative
    proportional fitting with chances of at most 1.

    Cells of groups out of reach are kept whole; the other groups share what these
    leave of the sample. Every cell carries the target shares of its groups, so a sweep
    joins nothing: axes with few groups are totalled into one factor a group, and the
    cells of one source, few as they are, are summed where they lie.
    """
    few = {axis for axis, target in targets.items() if axis == "topic" or isinstance(target, Mapping)}
    order = sorted(targets, key=lambda axis: axis not in few)
    cells, size_of, short, shares = cells.withColumn("whole", F.lit(False)), {}, {}, {}
    for axis in order:
        groups = wanted_shares(cells.groupBy(axis).agg(F.sum("n").alias("own")), axis, targets[axis]).checkpoint()
        # Rounding must not put the group that sets the level out of reach.
        reached = F.col("own") >= F.col("share") * (reachable_level(groups) * (1 - 1e-9))
        goal = groups.select(axis, "own", F.when(reached, F.col("share")).alias(f"{axis}_share"))
        share = F.col(f"{axis}_share")
        short[axis], shares[axis], own, level = goal.agg(
            F.sum(F.when(share.isNull(), F.col("own")).otherwise(0.0)), F.sum(share),
            F.sum(F.when(share.isNotNull(), F.col("own"))),
            F.min(F.when(share > 0, F.col("own") / share))).first()
        size_of[axis] = min(1.0, level * shares[axis] / own) if own else 1.0
        goal = goal.drop("own")
        cells = (cells.join(F.broadcast(goal) if axis in few else goal, axis)
                 .withColumn("whole", F.col("whole") | share.isNull()))
    cells = cells.withColumn("chance", F.lit(1.0)).checkpoint()
    whole = F.when(F.col("whole"), F.col("n")).otherwise(0.0)
    held, size = cells.agg(F.sum(whole), F.sum(F.col("n") - whole)).first()
    if not size:
        return cells
    for part in size_of.values():
        size *= part
    loose = (F.col("n") - whole) * F.col("chance")
    groups = {axis: [r[0] for r in cells.select(axis).distinct().collect()] for axis in few}
    numbers = {axis: F.array_position(F.lit(named), F.col(axis)) for axis, named in groups.items()}
    cells = cells.select("*", F.lit(0).alias("zero"), *[n.cast("int").alias(f"{axis}_no") for axis, n in numbers.items()])
    # Values that change with each sweep are looked up in arrays, not written into the
    # expressions, so that Spark compiles their code once.
    for _ in range(SWEEPS):
        cells = cells.withColumn("last", F.col("chance"))
        for axis in order:
            scale = (size + held - short[axis]) / shares[axis] if shares[axis] else 0.0
            if axis in few:
                totals = cells.groupBy(axis).agg(F.first(f"{axis}_share"), F.sum(whole), F.sum(loose))
                steps = {g: max((share or 0.0) * scale - kept, 0.0) / now if now > 0 else 1.0
                         for g, share, kept, now in totals.collect()}
                factor = F.get(F.lit([1.0, *[steps[g] for g in groups[axis]]]), F.col(f"{axis}_no"))
            else:
                group = Window.partitionBy(axis)
                goal = F.col(f"{axis}_share") * F.get(F.lit([scale]), F.col("zero")) - F.sum(whole).over(group)
                now = F.sum(loose).over(group)
                cells = cells.withColumn("factor", F.when(now > 0, F.greatest(goal, F.lit(0.0)) / now).otherwise(1.0))
                factor = F.col("factor")
            moved = F.least(F.lit(1.0), F.col("chance") * factor)
            cells = cells.withColumn("chance", F.when(F.col("whole"), 1.0).otherwise(moved)).drop("factor")
        cells = cells.withColumn("moved", F.abs(F.col("chance") - F.col("last"))).drop("last").checkpoint()
        moved, top = cells.agg(F.max("moved"), F.max(F.when(~F.col("whole"), F.col("chance")))).first()
        cells = cells.drop("moved")
        if not top or moved < TOLERANCE:
            return cells
        # As long as no cell is whole, the sample can grow.
        size /= top
    log.warning("target shares not settled after %d sweeps: chances still moved by %.2g", SWEEPS, moved)
    return cells


def mix_sources(docs: DataFrame, targets: Mapping[str, Target] = TARGETS,
                terms: Mapping[str, list[str]] = TOPIC_TERMS, seed: int = 1,
                topic_column: str | None = None) -> DataFrame:
    """All columns of ``docs`` plus a struct ``mix`` (which replaces a column so named):
    ``topic``, ``tokens``, ``probability`` and ``kept``.

    Kept documents hold the target token shares in expectation, in a sample as large
    as that allows. Groups too small for their target are kept whole and don't make
    the sample smaller. Topics come from ``topic_column``, if the corpus has one with up to some hundred topics, else
    from ``terms`` in the text. The draw hashes ``doc_id`` and ``seed``, so it repeats;
    rows with equal ids share it. Null and unlisted sources, languages and topics form
    one group each axis. Documents without tokens have no weight and are kept.
    """
    topic = F.col(f"`{topic_column}`").cast("string") if topic_column else topic_of(F.col("text"), terms)
    columns = [c for c in docs.columns if c != "mix"]
    axes = {"source": F.col("source").cast("string"), "lang": F.col("lang").cast("string"), "topic": topic}
    keys = {}
    for axis, column in axes.items():
        listed = column.isin(*targets[axis]) if isinstance(targets[axis], Mapping) else column.isNotNull()
        keys[axis] = F.when(listed, column).otherwise(F.lit(OTHER))
    # Each input row is one struct beside the keys, so its column names can't clash.
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col("doc_id").alias("id"), topic.alias("named"),
        token_count(F.col("text")).cast("long").alias("tokens"), *[key.alias(axis) for axis, key in keys.items()])
    cells = (found.groupBy(*axes).agg(F.sum("tokens").cast("double").alias("n")).where("n > 0").checkpoint())
    chances = fit_cells(cells, {axis: targets[axis] for axis in axes}).select(*axes, "chance")
    if chances.count() <= BROADCAST_CELLS:
        chances = F.broadcast(chances)
    draw = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    chance = F.when(F.col("tokens") == 0, 1.0).otherwise(F.coalesce("chance", F.lit(1.0)))
    return found.join(chances, list(axes), "left").select(
        *[F.col("row").getField(c).alias(c) for c in columns],
        F.struct(F.col("named").alias("topic"), "tokens", chance.alias("probability"), (draw < chance).alias("kept")).alias("mix"))
