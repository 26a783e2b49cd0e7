"""Streaming job that validates and triages contribution forms as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger import schemas
from aeroledger.community import store, tags, validation
from aeroledger.community.forms import parse_forms
from aeroledger.functions.times import utc_date
from aeroledger.sinks.folders import write_table
from aeroledger.sources.submissions import read_submission_schema
from aeroledger.sources.tables import stream_table
from aeroledger.streaming.batches import BatchTable, process_available_batches
from aeroledger.workspace import cached, materialize

VERDICTS_SCHEMA = "issue_number bigint, verdict string, records bigint, problems bigint, author_id bigint, opened_at timestamp"


def stream_form_triage(
    spark: SparkSession,
    source: str,
    submissions: str,
    definitions: str,
    output: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append one verdict per incoming form to OUTPUT/verdicts, then recompute and return OUTPUT/daily_counts.

    Existing tag types are read from the stored `submissions` once per call.
    """
    verdicts = BatchTable(f"{output}/verdicts", VERDICTS_SCHEMA)
    known_types = materialize(
        tags.get_first_seen_types(store.read_records(spark, submissions))
    )
    schema = read_submission_schema(spark, definitions)

    def triage_batch(forms: DataFrame, batch_id: int) -> None:
        with cached(parse_forms(forms)) as parsed_forms:
            problems = validation.find_form_problems(parsed_forms, schema, known_types)
            verdicts.write(
                validation.triage_submissions(
                    parsed_forms, problems, "author_id", "opened_at"
                ),
                batch_id,
            )

    process_available_batches(
        stream_table(spark, source, schemas.SUBMISSION_FORMS, files_per_batch),
        output,
        triage_batch,
    )
    return write_table(
        count_daily_verdicts(verdicts.all_rows(spark)), f"{output}/daily_counts"
    )


def count_daily_verdicts(verdicts: DataFrame) -> DataFrame:
    """Count forms, records and distinct authors by verdict and UTC date opened, including late-arriving forms."""
    return verdicts.groupBy(utc_date("opened_at").alias("day"), "verdict").agg(
        F.expr("count(*) AS forms"),
        F.expr("ifnull(sum(records), 0) AS records"),
        F.expr("count(DISTINCT author_id) AS authors"),
    )
