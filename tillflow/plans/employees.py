"""Employee queries: SCD Type 2 dimension, change history, headcount and payroll."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.feeds import EMPLOYEES, EXPENSES
from tillflow.functions.retail import REGION_FACTORS
from tillflow.operators import history
from tillflow.plans import defaults
from tillflow.plans.registry import query
from tillflow.reports import payroll, workforce
from tillflow.sources.dataset import Dataset
from tillflow.sources.lake import Lake
from tillflow.sources.replay import replay_incrementally
from tillflow.streaming import employees
from tillflow.streaming.ingest import parse_changes
from tillflow.streaming.runner import await_queries


@query
def stream_employee_dimension(
    spark: SparkSession,
    folder: str,
    *,
    cutoffs: Sequence[str] = defaults.DIMENSION_CUTOFFS,
) -> DataFrame:
    """Build the SCD2 dimension from the CDC stream over several incremental runs and return it."""
    lake = Lake.scratch(spark, "dimension")
    for (changes,) in replay_incrementally(
        lake, "ingestion_time", cutoffs, changes=Dataset(spark, folder).changes()
    ):
        await_queries(employees.start_dimension(lake, changes))
    return employees.read_dimension(lake)


@query
def earliest_insert_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's earliest archived insert, with their attributes at hire."""
    return history.get_first_hires(Dataset(spark, folder).changes())


@query
def scd2_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Build the initial SCD2 dimension, with one current version from each employee's earliest archived insert."""
    return history.open_versions(
        history.get_first_hires(Dataset(spark, folder).changes())
    )


@query
def scd2_apply_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run an SCD2 merge: apply the employee topic to the archived dimension as one batch, without writing."""
    return history.apply_changes(
        _build_archived_dimension(spark, folder), _read_topic_changes(spark, folder)
    )


@query
def scd2_expire(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived dimension versions that updates in the employee topic would expire."""
    return _get_versions_closed_by_topic(spark, folder).filter("NOT is_del")


@query
def scd2_soft_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived dimension versions that deletes in the employee topic would soft-delete."""
    return _get_versions_closed_by_topic(spark, folder).filter("is_del")


@query
def scd2_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new versions that the employee topic would insert if applied as one batch."""
    return history.open_versions(
        history.get_latest_states(_read_topic_changes(spark, folder))
    )


@query
def employee_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the full version history of every employee."""
    lake = Lake.scratch(spark, "history")
    employees.bootstrap_history(lake, Dataset(spark, folder).changes())
    return employees.read_history(lake).drop("operation")


@query
def employee_history_late_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap the history table from the archive, stream the employee topic into it and return the result."""
    dataset = Dataset(spark, folder)
    lake = Lake.scratch(spark, "history")
    employees.bootstrap_history(lake, dataset.changes())
    await_queries(
        employees.start_history(lake, parse_changes(dataset.raw_stream(EMPLOYEES)))
    )
    return employees.read_history(lake).drop("surrogate_key", "start_date", "end_date")


@query
def stream_current_employees(
    spark: SparkSession, folder: str, *, cutoffs: Sequence[str] = defaults.TOPIC_CUTOFFS
) -> DataFrame:
    """Upsert the employee topic into the current staff table over several incremental runs and return the table."""
    lake = Lake.scratch(spark, "staff")
    for (raw,) in replay_incrementally(
        lake, "msg_time", cutoffs, employees=Dataset(spark, folder).raw(EMPLOYEES)
    ):
        await_queries(employees.start_staff_upsert(lake, raw))
    return employees.read_staff(lake)


@query
def active_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Return active employees, flagging those eligible to sell."""
    return workforce.build_roster(Dataset(spark, folder).changes())


@query
def distinct_employee_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return all distinct employee ids, including those of former employees."""
    return workforce.get_issued_ids(Dataset(spark, folder).changes())


@query
def employee_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the field-level audit trail of employee updates."""
    return workforce.extract_field_changes(Dataset(spark, folder).changes())


@query
def change_chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find CDC events that are inconsistent with the employee's previous event."""
    return workforce.find_cdc_inconsistencies(Dataset(spark, folder).changes())


@query
def daily_headcount(
    spark: SparkSession,
    folder: str,
    *,
    start_date: date = defaults.FIRST_DAY,
    end_date: date = defaults.LAST_DAY,
) -> DataFrame:
    """Compute end-of-day headcount and annual salary cost per region and department."""
    return workforce.daily_headcount(
        Dataset(spark, folder).changes(), start_date, end_date
    )


@query
def workforce_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Count hires, exits and transfers per month and region."""
    return workforce.compute_headcount_movement(Dataset(spark, folder).changes())


@query
def hire_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute week-by-week retention for each weekly hire cohort."""
    return workforce.compute_cohort_retention(Dataset(spark, folder).changes())


@query
def role_salary_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active employee's salary band, flagging out-of-band salaries."""
    return payroll.check_salary_bands(
        history.get_active_employees(Dataset(spark, folder).changes())
    )


@query
def payroll_postings(
    spark: SparkSession,
    folder: str,
    *,
    pay_dates: Sequence[date] = defaults.PAY_DATES,
    region_factors: Mapping[int, float] = REGION_FACTORS,
) -> DataFrame:
    """Generate one monthly salary expense per pay date and active employee."""
    return payroll.build_salary_postings(
        Dataset(spark, folder).changes(), pay_dates, region_factors
    )


@query
def payroll_reconciliation(
    spark: SparkSession, folder: str, *, pay_dates: Sequence[date] = defaults.PAY_DATES
) -> DataFrame:
    """Find missing salary payments, duplicate payments and payments to people not employed on the pay date."""
    dataset = Dataset(spark, folder)
    return payroll.reconcile_payroll(
        dataset.facts(EXPENSES, since=min(pay_dates, default=None)),
        dataset.changes(),
        pay_dates,
    )


def _build_archived_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD2 dimension from all archived CDC events."""
    return history.full_history(Dataset(spark, folder).changes()).drop(
        "operation", "valid_from", "valid_to"
    )


def _read_topic_changes(spark: SparkSession, folder: str) -> DataFrame:
    return parse_changes(Dataset(spark, folder).raw(EMPLOYEES))


def _get_versions_closed_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    latest_states = history.get_latest_states(_read_topic_changes(spark, folder))
    return history.close_versions(
        _build_archived_dimension(spark, folder).filter("is_curr"), latest_states
    ).filter("NOT is_curr")
