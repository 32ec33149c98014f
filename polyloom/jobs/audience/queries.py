"""Entry points for the audience jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from polyloom.jobs.audience import profile
from polyloom.jobs.audience.recommendations import recommend_performers
from polyloom.jobs.audience.streams import DailyTickets, LoyalClients, TicketValidation
from polyloom.plans.scratch import create_scratch_output, new_scratch_path
from polyloom.sources.tables import select_parties_by_kind, read_table, read_tables
from polyloom.streaming.replay import replay


def clients_without_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email addresses of clients with no phone number."""
    clients = select_parties_by_kind(
        read_table(spark, data_dir, "parties"), "client", "phone"
    )
    return clients.where("phone IS NULL").selectExpr("client AS e_mail")


def top_loyal_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent visitors among clients who saw exactly one performer."""
    return profile.get_top_loyal_clients(read_table(spark, data_dir, "attendances"))


def client_performer_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct performers and concerts each client has seen."""
    return profile.count_performers_per_client(
        read_table(spark, data_dir, "attendances")
    )


def audience_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients per performer, by year and overall."""
    return profile.estimate_reach(read_table(spark, data_dir, "attendances"))


def audience_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of audience age per performer."""
    tables = read_tables(spark, data_dir, "attendances", "parties")
    return profile.compute_age_quantiles(
        **tables, quantiles={"age_p10": 0.1, "age_p50": 0.5, "age_p90": 0.9}
    )


def performer_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 1, 1), n: int = 5
) -> DataFrame:
    """Recommend the top unseen performers for each client, training on concerts before the cutoff."""
    attendances = read_table(spark, data_dir, "attendances")
    output = create_scratch_output(spark, "recommendations")
    recommendations, _ = recommend_performers(attendances, cutoff, n, output)
    return recommendations


def recommendation_hits(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 1, 1), n: int = 5
) -> DataFrame:
    """Count the clients who later saw a recommended performer, for the model and the popularity baseline."""
    attendances = read_table(spark, data_dir, "attendances")
    output = create_scratch_output(spark, "recommendations")
    _, evaluation = recommend_performers(attendances, cutoff, n, output)
    return evaluation


def ticket_stream_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tickets, including late and duplicate events, and return daily purchase counts."""
    job = DailyTickets(spark, new_scratch_path(spark, "daily_tickets"))
    return replay(job, read_table(spark, data_dir, "attendances"))


def loyal_clients_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tickets and return the clients who have seen exactly one performer by the end."""
    job = LoyalClients(spark, new_scratch_path(spark, "loyal_clients"))
    return replay(job, read_table(spark, data_dir, "attendances"))


def ticket_stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed tickets against the client and concert lookup tables and return each ticket's outcome."""
    lookup_tables = read_tables(spark, data_dir, "parties", "concerts")
    job = TicketValidation(
        spark, new_scratch_path(spark, "ticket_validation"), **lookup_tables
    )
    with job.keeping_lookups():
        return replay(job, read_table(spark, data_dir, "attendances"))
