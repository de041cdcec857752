"""Workforce analytics queries that run against a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ringtally.operators.summary import call_measures
from ringtally.periods import AS_OF, FIRST_DAY
from ringtally.session import new_work_path
from ringtally.sources.tables import (
    read_agent_events,
    read_all_agents_tickets,
    read_tickets,
)
from ringtally.streaming.sessions import sessionize
from ringtally.workforce import (
    activity,
    identity,
    names,
    pools,
    rankings,
    shifts,
    staffing,
)


def agent_weekly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five agents per client and week, with their previous week's rank."""
    return rankings.weekly_leaderboard(read_tickets(spark, data_dir))


def quality_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, deterministic sample of three answered calls per agent and week."""
    return rankings.draw_review_sample(read_tickets(spark, data_dir))


def agent_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the agent dimension with effective-dated name versions and read it back."""
    dimension = names.agent_dimension_table(spark, new_work_path(spark, "agents"))
    dimension.replace(names.build_name_history(read_tickets(spark, data_dir)))
    return dimension.read()


def agent_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each clock hour that each agent was busy."""
    return activity.hourly_occupancy(read_tickets(spark, data_dir))


def agent_overlapping_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agents with overlapping calls, which suggest shared logins or stuck tickets."""
    return activity.overlapping_talks(read_tickets(spark, data_dir))


def agent_shift_timesheet(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build agent shifts from login events, with totals for the work sessions in each shift."""
    timesheet = shifts.Timesheet.at(spark, new_work_path(spark, "timesheet"))
    sessions = sessionize(read_all_agents_tickets(spark, data_dir))
    shifts.write_timesheet(read_agent_events(spark, data_dir), sessions, now, timesheet)
    return timesheet.shifts.read()


def agent_paid_time_utilisation(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return logged-in time spent on calls and time worked while logged out, per agent and day."""
    shift_intervals = shifts.shift_spans(read_agent_events(spark, data_dir), now)
    return shifts.daily_utilisation(
        shift_intervals, read_all_agents_tickets(spark, data_dir)
    )


def agent_campaign_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of campaigns linked by shared agents."""
    return pools.campaign_pools(read_tickets(spark, data_dir))


def staffing_requirement(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_DAY, weeks: int = 6
) -> DataFrame:
    """Estimate agents needed per client and hour of week to answer 80% of calls in 20 seconds."""
    return staffing.estimate_required_agents(
        read_tickets(spark, data_dir), first_day, weeks
    )


def agent_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each agent ID and name to a person."""
    return identity.resolve_people(read_tickets(spark, data_dir))


def person_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call volume, rates and averages per person across all their logins and names."""
    tickets = read_tickets(spark, data_dir)
    return identity.kpis_by_person(
        call_measures(tickets), identity.resolve_people(tickets)
    )
