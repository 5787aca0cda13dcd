"""Fault injection for recovery testing: fail a build mid-write to simulate cluster loss before rerunning it."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when

from clickmill.monitoring.journal import Journal, StageRun
from clickmill.operators.facts import make_facts
from clickmill.plans.build import Steps, run_steps
from clickmill.plans.gold import build_facts
from clickmill.plans.layout import Warehouse

STOP_MESSAGE = "stopped for a restart drill"


def inject_fact_stage_failure(
    journal: Journal, steps: Steps, warehouse: Warehouse
) -> None:
    """Run a build that fails in the fact stage's write tasks. Call `run_steps` with the same journal to resume it."""

    def run_failing_stage() -> StageRun:
        paths = warehouse.silver, warehouse.products, warehouse.facts
        return build_facts(journal.spark, journal, *paths, derive=_make_failing_facts)

    try:
        run_steps(journal, {**steps, "fact_events": run_failing_stage})
    except (PySparkException, Py4JJavaError) as error:
        if STOP_MESSAGE not in str(error):
            raise


def _make_failing_facts(events: DataFrame, history: DataFrame) -> DataFrame:
    failing_event_id = when(
        col("event_id").isNotNull(), raise_error(STOP_MESSAGE)
    ).otherwise(col("event_id"))
    return make_facts(events, history).withColumn("event_id", failing_event_id)
