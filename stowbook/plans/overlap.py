"""Exact set overlap search that avoids comparing all pairs of sets.

Query sets are rows of ``set_id``, ``member`` and ``need``, the minimum overlap for a match. The
corpus being searched is rows of ``set_id``, ``member`` and ``set_size``. The size is only used for
pruning, so ``find_lowest_matches`` accepts any upper bound.

Members may be structs in which one field identifies their *family*, provided that two sets share
at most one member per family. A frequent family is then excluded from the probes as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from stowbook.plans.combine import join_aggregate, union_by_name
from stowbook.plans.ordered import preceding
from stowbook.plans.scratch import materialize

# Sets per member that ``find_lowest_matches`` scans initially, and the growth per iteration.
INITIAL_SEARCH_DEPTH = 32
DEPTH_GROWTH_FACTOR = 8
# A search that averages at most this many sets per probe runs without a depth limit.
CHEAP_SEARCH_THRESHOLD = 128


def mark_probes(
    queries: DataFrame, corpus: DataFrame, family: str | None = None
) -> DataFrame:
    """Add ``is_probe`` to flag the members that each query set uses to look up candidates.

    A set can skip its ``need - 1`` most frequent members and still find every match (prefix
    filtering). ``n_holders`` counts the corpus sets containing a member; members absent from the
    corpus are dropped.
    """
    frequencies = corpus.groupBy("member").agg(count("*").alias("n_holders"))
    with_frequency = materialize(join_aggregate(queries, frequencies, "member"))
    rank_totals = {"n_commoner": lit(1)}
    if family is None:
        with_frequency = with_frequency.withColumn("rarity", -col("n_holders"))
        ranked = preceding(
            with_frequency, ["set_id"], ["rarity", "member"], rank_totals
        )
    else:
        with_frequency = with_frequency.withColumn("family", col("member")[family])
        key = ["set_id", "family"]
        families = materialize(
            with_frequency.groupBy(key).agg((-F.sum("n_holders")).alias("rarity"))
        )
        ranked = with_frequency.join(
            preceding(families, ["set_id"], ["rarity", "family"], rank_totals), key
        )
    is_probe = col("n_commoner") >= col("need") - 1
    return ranked.select(
        "set_id", "member", "need", "n_holders", is_probe.alias("is_probe")
    )


def find_proper_supersets(corpus: DataFrame) -> DataFrame:
    """Pair each ``set_id`` with every ``other_id`` that is a proper superset of it."""
    queries = corpus.select("set_id", "member", col("set_size").alias("need"))
    return _find_verified_matches(
        mark_probes(queries, corpus), corpus, corpus, min_spare=1
    )


def find_lowest_matches(
    queries: DataFrame, corpus: DataFrame, k: int, family: str | None = None
) -> DataFrame:
    """Return matches (``set_id``, ``other_id``) that include each query's ``k`` lowest by ID.

    When probes hit many sets, only the lowest set IDs per probe are scanned. A query is finished
    once it has ``k`` matches below its first unscanned set; the rest are retried at greater depth.
    This avoids a full self-join of a large group of near-duplicate sets.
    """
    pending = materialize(
        mark_probes(queries.select("set_id", "member", "need"), corpus, family)
    )
    results = []
    ranked_corpus = None
    depth = INITIAL_SEARCH_DEPTH
    while _avg_sets_per_probe(pending) > max(depth, CHEAP_SEARCH_THRESHOLD):
        if ranked_corpus is None:
            ranked_corpus = materialize(
                preceding(corpus, ["member"], ["set_id"], {"rank": lit(1)})
            )
        matches, unfinished = _search_to_depth(pending, ranked_corpus, depth, k, family)
        results.append(matches.join(unfinished, "set_id", "left_anti"))
        pending = materialize(pending.join(unfinished, "set_id", "left_semi"))
        depth *= DEPTH_GROWTH_FACTOR
    return union_by_name(
        [*results, _find_verified_matches(pending, corpus, corpus, family)]
    )


def _avg_sets_per_probe(queries: DataFrame) -> float:
    return queries.filter("is_probe").agg(avg("n_holders")).first()[0] or 0


def _search_to_depth(
    queries: DataFrame, ranked_corpus: DataFrame, depth: int, k: int, family: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the matches below each query's first unscanned set, and the unfinished queries."""
    first_unscanned = ranked_corpus.filter(col("rank") == depth).selectExpr(
        "member", "set_id AS horizon"
    )
    cutoffs = materialize(
        queries.filter("is_probe")
        .join(first_unscanned, "member")
        .groupBy("set_id")
        .agg(F.min("horizon").alias("horizon"))
    )
    matches = materialize(
        _find_verified_matches(
            queries, ranked_corpus.filter(col("rank") < depth), ranked_corpus, family
        )
        .join(cutoffs, "set_id", "left")
        .filter("horizon IS NULL OR other_id < horizon")
        .drop("horizon")
    )
    finished = matches.groupBy("set_id").count().filter(col("count") >= k)
    return matches, materialize(cutoffs.join(finished, "set_id", "left_anti"))


def _find_verified_matches(
    queries: DataFrame,
    postings: DataFrame,
    corpus: DataFrame,
    family: str | None = None,
    min_spare: int = 0,
) -> DataFrame:
    """Generate candidates by joining the probes to ``postings``, then verify their overlap.

    ``postings`` is the subset of corpus rows to probe. A candidate's size must exceed the required
    overlap by at least ``min_spare``.
    """
    other_columns = ["set_id AS other_id", "member", "set_size"]
    pair_key = ["set_id", "other_id", "need"]
    candidates = materialize(
        queries.filter("is_probe")
        .join(postings.selectExpr(other_columns), "member")
        .filter(col("set_size") >= col("need") + min_spare)
        .groupBy(*pair_key)
        .agg(count("*").alias("n_shared"))
    )
    non_probes = queries.filter("NOT is_probe").select("set_id", "member")
    other_members = corpus.selectExpr(other_columns)
    if family is None:
        shared_members = candidates.join(non_probes, "set_id")
        shared_members = shared_members.join(
            other_members, ["other_id", "member"], "left_semi"
        )
    else:
        member_family = col("member")[family].alias("family")
        shared_members = (
            join_aggregate(
                candidates,
                non_probes.select("set_id", member_family).distinct(),
                "set_id",
            )
            .join(
                other_members.select("other_id", "member", member_family),
                ["other_id", "family"],
            )
            .join(non_probes, ["set_id", "member"], "left_semi")
        )
    non_probe_overlap = shared_members.select(*pair_key, lit(1).alias("n_shared"))
    return (
        union_by_name([candidates, non_probe_overlap])
        .groupBy(*pair_key)
        .agg(F.sum("n_shared").alias("n_shared"))
        .filter("n_shared >= need")
        .select("set_id", "other_id")
    )
