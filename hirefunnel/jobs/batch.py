"""Batch jobs over the whole log: the hourly fact and its building blocks."""

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.operators import metrics, prepare, warehouse
from hirefunnel.plans.batch import load_hourly_fact
from hirefunnel.sources.session import new_run_dir, new_table_name, use_utc
from hirefunnel.sources.tables import read_job, read_tracking


def _inputs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return read_tracking(spark, data_dir), read_job(spark, data_dir)


def hourly_fact_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full batch load of the hourly fact (entity freshness) into a fresh warehouse table."""
    tracking, job = _inputs(spark, data_dir)
    table = new_table_name("hourly_fact")
    return load_hourly_fact(spark, tracking, job, table, new_run_dir(spark, table), "entity")


def hourly_fact_no_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch load without the ``updated_at`` column, written to its own warehouse table."""
    tracking, job = _inputs(spark, data_dir)
    table = new_table_name("hourly_fact_nf")
    return load_hourly_fact(spark, tracking, job, table, new_run_dir(spark, table), None)


def hourly_fact_bucket_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly fact with each bucket's own latest event time as ``updated_at``."""
    tracking, job = _inputs(spark, data_dir)
    return warehouse.hourly_fact(prepare.counted_events(tracking), job, "bucket")


def hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly funnel with entity freshness, before company enrichment."""
    tracking, _ = _inputs(spark, data_dir)
    return metrics.hourly_funnel(prepare.counted_events(tracking), "entity")


def attach_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly funnel with each row's hiring company."""
    tracking, job = _inputs(spark, data_dir)
    funnel = metrics.hourly_funnel(prepare.counted_events(tracking), "entity")
    return warehouse.attach_company(funnel, job)


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four per-type bucket metrics merged into one row per bucket."""
    tracking, _ = _inputs(spark, data_dir)
    return metrics.merge_metrics(tracking)


def attach_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged bucket metrics with the entity's latest unqualified time."""
    tracking, _ = _inputs(spark, data_dir)
    return metrics.attach_freshness(tracking)


def click_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, spend and mean bid per hourly bucket, from click events alone."""
    tracking, _ = _inputs(spark, data_dir)
    return metrics.click_metrics(tracking)


def conversion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions per hourly bucket, from conversion events alone."""
    tracking, _ = _inputs(spark, data_dir)
    return metrics.conversion_counts(tracking)


def qualified_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualified applications per hourly bucket, from qualified events alone."""
    tracking, _ = _inputs(spark, data_dir)
    return metrics.qualified_counts(tracking)


def unqualified_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unqualified applications per hourly bucket, from unqualified events alone."""
    tracking, _ = _inputs(spark, data_dir)
    return metrics.unqualified_counts(tracking)


def entity_updated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest unqualified event time per job, publisher, campaign and group."""
    tracking, _ = _inputs(spark, data_dir)
    return metrics.entity_updated_at(tracking)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counted events every funnel job reads."""
    tracking, _ = _inputs(spark, data_dir)
    return prepare.counted_events(tracking)


def event_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's seven funnel columns, read with the declared schema."""
    tracking, _ = _inputs(spark, data_dir)
    return prepare.project_event_columns(tracking)


def job_dimension_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job dimension's funnel columns as the company lookup."""
    _, job = _inputs(spark, data_dir)
    return warehouse.job_lookup(job)


def drop_jobless_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows that name a job, before any aggregation."""
    tracking, _ = _inputs(spark, data_dir)
    return prepare.drop_jobless_events(tracking)


def event_type_filter(spark: SparkSession, data_dir: str, event_type: str = "click") -> DataFrame:
    """Log rows of one event type, matched exactly as stored."""
    tracking, _ = _inputs(spark, data_dir)
    return prepare.filter_event_type(tracking, event_type)


def null_id_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows with missing ids as 0 and a click's missing bid as 0."""
    tracking, _ = _inputs(spark, data_dir)
    return prepare.default_null_ids(tracking)


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date and hour of each log row's parsed event time."""
    tracking, _ = _inputs(spark, data_dir)
    return prepare.time_buckets(tracking)


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged event once, replays collapsed on create_time."""
    tracking, _ = _inputs(spark, data_dir)
    return prepare.dedup_events(tracking)


def events_since(spark: SparkSession, data_dir: str, mark: str = "2026-05-04 06:00:00") -> DataFrame:
    """Log rows at or after ``mark``, the time filter of each load cycle."""
    tracking, _ = _inputs(spark, data_dir)
    return prepare.events_since(tracking, mark)
