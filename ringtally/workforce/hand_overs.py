"""Record linkage between a person's retired login and the login that replaces it.

Each link is evaluated independently, before any transitive linking. The logins must share a
client, and the second must start around the time the first ends, so logins used concurrently or
alternately are not linked. Each must also be the other's unique best match: an exact name match
ranks above a fuzzy one, then a shorter gap ranks above a longer one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    explode,
    expr,
    percentile,
    split,
    struct,
    unix_date,
)

from ringtally.operators.joins import join_null_safe
from ringtally.session import truncate_lineage


@dataclass(frozen=True)
class MatchingRules:
    """Thresholds for matching logins and names to the same person.

    Names shorter than ``min_length_for_typos`` are too short for a one-letter difference to count
    as a typo. Two logins may overlap by up to ``hand_over_days`` or be up to ``max_pause_days``
    apart. ``stray_share`` is the fraction of a login's tickets trimmed from each end of its active
    period, so that outliers such as misdated tickets do not extend it.
    """

    min_length_for_typos: int = 8
    hand_over_days: int = 2
    max_pause_days: int = 14
    stray_share: float = 0.02


def with_deletion_variants(names: DataFrame, rules: MatchingRules) -> DataFrame:
    """Explode each name into itself and its single-character deletions.

    Names that are one typo apart share a ``variant``.
    """
    max_position = (
        f"if(length(name_key) >= {rules.min_length_for_typos}, length(name_key), 0)"
    )
    return (
        names.filter("name_key IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {max_position})) AS dropped")
        .selectExpr(
            "*",
            "if(dropped = 0, name_key, overlay(name_key, '', dropped, 1)) AS variant",
        )
    )


def find_hand_overs(
    logins: DataFrame, aliases: DataFrame, activity: DataFrame, rules: MatchingRules
) -> DataFrame:
    """Return pairs of ``earlier`` and ``later`` logins that belong to the same person.

    ``logins`` holds the established ``name_key`` values of each ``agent_id``, and ``aliases`` holds
    all of its values. ``activity`` holds its ticket ``count`` per ``client_id`` and ``day``.
    """
    candidates = truncate_lineage(
        _find_predecessor_candidates(
            _build_match_blocks(logins, activity, rules), rules
        )
    )
    cost = struct(expr("earlier_name <> later_name AS renamed"), "pause")
    links = truncate_lineage(
        _filter_by_name_match(candidates, logins, aliases)
        .groupBy("earlier", "later")
        .agg(F.min(cost).alias("cost"))
    )
    matches = links
    for side in ("earlier", "later"):
        cost_counts = links.groupBy(side, "cost").count()
        best = cost_counts.groupBy(side).agg(
            F.min(struct("cost", "count")).alias("best")
        )
        matches = matches.join(
            best.filter("best.count = 1").select(side, "best.cost"), [side, "cost"]
        )
    return matches.select("earlier", "later")


def _build_match_blocks(
    logins: DataFrame, activity: DataFrame, rules: MatchingRules
) -> DataFrame:
    """Return each login's ``first`` and ``last`` active day, once per blocking key it shares."""
    percentiles = [rules.stray_share, 1 - rules.stray_share]
    bounds = percentile(unix_date("day"), percentiles, col("count")).cast("array<int>")
    spans = (
        activity.groupBy("agent_id")
        .agg(bounds[0].alias("first"), bounds[1].alias("last"))
        .dropna()
    )
    clients = activity.select("agent_id", "client_id").dropna().distinct()
    named_logins = logins.dropna().join(spans, "agent_id").join(clients, "agent_id")

    exact_blocks = named_logins.selectExpr(
        "*", "concat(client_id, '=', name_key) AS block", "agent_id AS member"
    )
    fuzzy_blocks = with_deletion_variants(named_logins, rules).selectExpr(
        *named_logins.columns,
        "concat(client_id, '~', variant) AS block",
        "name_key AS member",
    )
    blocks = exact_blocks.unionByName(fuzzy_blocks)
    block_flags = blocks.groupBy("block").agg(
        expr("min(member) < max(member) AS shared")
    )
    return truncate_lineage(
        join_null_safe(blocks, block_flags.filter("shared"), ["block"])
    )


def _find_predecessor_candidates(blocks: DataFrame, rules: MatchingRules) -> DataFrame:
    """For each login, find the logins in its blocks that ended closest to its first day.

    Predecessors are reduced to the nearest per block and day before the join, so a common name does
    not cause a pairwise explosion. On a tie, two are kept, which is enough to detect the ambiguity.
    """
    earliest_start = f"greatest(first + 1, last - {rules.hand_over_days})"
    candidate_days = expr(
        f"explode(sequence({earliest_start}, last + {max(rules.max_pause_days, 1)}))"
    )
    gap_days = F.abs(col("day") - col("last") - 1)
    predecessor = struct(
        col("agent_id").alias("earlier"),
        col("name_key").alias("earlier_name"),
        col("last").alias("ended"),
        gap_days.alias("pause"),
    ).alias("ending")
    nearest = array(
        F.min(struct(gap_days, predecessor)).ending,
        F.max(struct(-gap_days, predecessor)).ending,
    )
    predecessors = (
        blocks.withColumn("day", candidate_days)
        .groupBy("block", col("day").alias("first"))
        .agg(array_distinct(nearest).alias("nearest"))
    )
    return (
        join_null_safe(blocks, predecessors, ["block", "first"])
        .selectExpr(
            "agent_id AS later", "name_key AS later_name", "last", "inline(nearest)"
        )
        .filter("last > ended")
    )


def _filter_by_name_match(
    candidates: DataFrame, logins: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Keep candidates whose names are equal or differ only by a likely typo.

    A difference counts as a typo if either login has tickets with the other's spelling. Otherwise,
    the differing words must end in the same letter (unlike Mario and Maria) and must not both
    occur in other people's names.
    """
    spellings = aliases.select("agent_id", "name_key").distinct()
    words = logins.select("name_key").distinct().select(explode(split("name_key", " ")))
    common_words = words.toDF("word").groupBy("word").count().filter("count > 1")
    for side, other_side in (("earlier", "later"), ("later", "earlier")):
        differing_words = array_except(
            split(f"{side}_name", " "), split(f"{other_side}_name", " ")
        )
        common_word_flags = common_words.selectExpr(
            f"word AS {side}_word", f"true AS {side}_usual"
        )
        spelling_flags = spellings.toDF(side, f"{other_side}_name").selectExpr(
            "*", f"true AS {side}_shows_both"
        )
        candidates = (
            candidates.withColumn(f"{side}_word", array_join(differing_words, ""))
            .join(common_word_flags, f"{side}_word", "left")
            .join(spelling_flags, [side, f"{other_side}_name"], "left")
        )
    return candidates.filter("""earlier_shows_both OR later_shows_both OR (
        right(earlier_word, 1) = right(later_word, 1)
        AND (earlier_usual AND later_usual) IS NULL)""")
