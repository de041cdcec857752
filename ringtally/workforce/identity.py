"""Entity resolution that maps agent ids and names to people.

1. Names are normalized to ignore case, accents, punctuation and word order.
2. A login is personal if a few established names cover most of its tickets. Every name under a
   personal login, even if misspelled or changed, resolves to the same person.
3. A personal login that replaces another with the same name, or a likely misspelling of it,
   resolves to the same person; see :mod:`ringtally.workforce.hand_overs`.
4. Tickets under a shared, blank or malformed login are matched by name, provided that exactly one
   person has that name.

Fuzzy matching joins on shared deletion variants, which avoids pairwise name comparisons.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    expr,
    lit,
    nullif,
    sort_array,
    to_date,
    translate,
    trim,
    when,
)

from ringtally.functions.aggregates import most_frequent
from ringtally.functions.numeric import is_true
from ringtally.functions.text import fold_case, words
from ringtally.functions.tickets import MISSING_LABEL, NO_AGENT
from ringtally.operators.calls import with_normalized_labels
from ringtally.operators.components import with_connected_component
from ringtally.operators.joins import join_null_safe
from ringtally.operators.summary import roll_up
from ringtally.reports.kpis import kpis_by
from ringtally.session import truncate_lineage
from ringtally.workforce.hand_overs import (
    MatchingRules,
    find_hand_overs,
    with_deletion_variants,
)

# Placeholder ids: the no-agent sentinel, the sentinel without its backslash, and the empty string.
_PLACEHOLDER_IDS = (NO_AGENT, "N", "")
_ACCENTED_CHARS = "áàâãäéèêëíìîïóòôõöúùûüñç"
_UNACCENTED_CHARS = "aaaaaeeeeiiiiooooouuuunc"

# A name is established if it appears on at least this share of a login's named tickets.
_MIN_ESTABLISHED_NAME_SHARE = 0.15
# A login is personal if its established names cover at least this share of its named tickets.
_MIN_PERSONAL_LOGIN_SHARE = 0.6


def resolve_people(
    tickets: DataFrame, rules: MatchingRules = MatchingRules()
) -> DataFrame:
    """Return one row per agent id and name, with the resolved ``person_id`` and ``person_name``.

    ``person_id`` is the smallest of the person's login ids. ``matched_by`` is ``login``,
    ``linked_login``, ``name`` or ``similar_name``; without a unique match it is ``unresolved`` and
    the person is null. Names are truncated and defaulted as in the summary, so the result can be
    joined to it.
    """
    activity = truncate_lineage(
        with_normalized_labels(tickets)
        .groupBy(
            "agent_id", "agent_name", "client_id", to_date("start_time").alias("day")
        )
        .count()
    )
    is_valid_login = is_true(~col("agent_id").isin(*_PLACEHOLDER_IDS))
    aliases = truncate_lineage(
        activity.groupBy("agent_id", "agent_name")
        .agg(F.sum("count").alias("tickets"))
        .withColumn("name_key", _name_key())
    ).filter(is_valid_login | col("name_key").isNotNull())
    personal_logins = truncate_lineage(_personal_logins(aliases.filter(is_valid_login)))
    hand_overs = find_hand_overs(personal_logins, aliases, activity, rules)
    logins = truncate_lineage(
        with_connected_component(personal_logins, "agent_id", hand_overs, "person_id")
    )

    login_to_person = logins.select("agent_id", "person_id").distinct()
    login_matches = aliases.join(login_to_person, "agent_id").withColumn(
        "matched_by", expr("if(agent_id = person_id, 'login', 'linked_login')")
    )
    name_matches = _match_by_name(
        aliases.join(login_to_person, "agent_id", "left_anti"), logins, rules
    )
    person_names = (
        login_matches.filter("name_key IS NOT NULL")
        .groupBy("person_id")
        .agg(trim(most_frequent("agent_name", "tickets")).alias("person_name"))
    )
    return (
        login_matches.unionByName(name_matches)
        .join(person_names, "person_id", "left")
        .select(
            "agent_id",
            "agent_name",
            "person_id",
            "person_name",
            "matched_by",
            "tickets",
        )
    )


def kpis_by_person(measures: DataFrame, people: DataFrame) -> DataFrame:
    """Compute KPIs for each person identified by :func:`resolve_people`.

    Unattributed calls are reported in the ``(unresolved)`` and ``(no agent)`` rows, which have a
    null ``person_id``, so the totals include every call.
    """
    join_keys = ["agent_id", "agent_name"]
    name_sql = """CASE WHEN matched_by IS NULL THEN '(no agent)'
        WHEN person_id IS NULL THEN '(unresolved)' ELSE person_name END"""
    attributed = join_null_safe(roll_up(measures, join_keys), people, join_keys, "left")
    return kpis_by(
        attributed.withColumn("person_name", expr(name_sql)),
        ["person_id", "person_name"],
    )


def _name_key() -> Column:
    normalized = translate(fold_case("agent_name"), _ACCENTED_CHARS, _UNACCENTED_CHARS)
    key = array_join(sort_array(array_distinct(words(normalized))), " ")
    return when(trim(normalized) != MISSING_LABEL.lower(), nullif(key, lit("")))


def _personal_logins(aliases: DataFrame) -> DataFrame:
    """Return personal logins with their established names, or a null name if they have no name."""
    name_counts = (
        aliases.filter("name_key IS NOT NULL")
        .groupBy("agent_id", "name_key")
        .agg(F.sum("tickets").alias("tickets"))
    )
    established = (
        name_counts.join(
            name_counts.groupBy("agent_id").agg(F.sum("tickets").alias("named")),
            "agent_id",
        )
        .selectExpr("agent_id", "name_key", "tickets / named AS share")
        .filter(col("share") >= _MIN_ESTABLISHED_NAME_SHARE)
        .withColumn("covered", F.sum("share").over(Window.partitionBy("agent_id")))
        .filter(col("covered") >= _MIN_PERSONAL_LOGIN_SHARE)
    )
    unnamed = aliases.join(name_counts, "agent_id", "left_anti")
    login_cols = ("agent_id", "name_key")
    return established.select(*login_cols).unionByName(
        unnamed.select(*login_cols).distinct()
    )


def _match_by_name(
    unmatched_aliases: DataFrame, logins: DataFrame, rules: MatchingRules
) -> DataFrame:
    """Match each alias to a unique person by exact name, or by fuzzy name if none is exact."""
    id_bounds = (
        F.min("person_id").alias("least"),
        F.max("person_id").alias("greatest"),
    )
    exact_matches = (
        logins.groupBy("name_key").agg(*id_bounds).withColumn("matched_by", lit("name"))
    )
    unmatched_names = (
        unmatched_aliases.select("name_key")
        .distinct()
        .join(exact_matches, "name_key", "left_anti")
    )
    fuzzy_matches = (
        with_deletion_variants(unmatched_names, rules)
        .join(
            with_deletion_variants(logins, rules).groupBy("variant").agg(*id_bounds),
            "variant",
        )
        .groupBy("name_key")
        .agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"))
        .withColumn("matched_by", lit("similar_name"))
    )
    unique_matches = (
        exact_matches.unionByName(fuzzy_matches)
        .filter("least = greatest")
        .selectExpr("name_key", "least AS person_id", "matched_by")
    )
    return unmatched_aliases.join(unique_matches, "name_key", "left").fillna(
        {"matched_by": "unresolved"}
    )
