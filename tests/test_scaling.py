"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

import json
import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger import workspace
from aeroledger.adsb import consolidation, traces
from aeroledger.adsb import queries as adsb
from aeroledger.community import queries as community
from aeroledger.days import DEFAULT_RUN_TIME, DayRange, filter_by_day_range
from aeroledger.fleet import queries as fleet
from aeroledger.fusion import queries as fusion
from aeroledger.learning import queries as learning
from aeroledger.learning import record_linkage
from aeroledger.operators.joins import broadcast_if_small, join_aggregates
from aeroledger.operators.partitioning import repartition_small_scan
from aeroledger.registry import queries as registry
from aeroledger.sources.traces import list_traces
from aeroledger.streaming import fleet as fleet_streams
from tests.support import files
from tests.support.data import write_tables
from tests.support.settings import session_settings

# Simulate a large cluster: disable auto-broadcast and lower the AQE thresholds so the hot key counts as skewed.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

LAZY_QUERIES = [
    adsb.consolidate_days,
    adsb.decode_positions,
    adsb.daily_utilisation,
    adsb.shared_codes,
    adsb.identity_periods,
    adsb.registration_conflicts,
    adsb.distinct_aircraft,
    registry.field_changes,
    registry.ownership_transfers,
    community.schema_violations,
    community.tag_conflicts,
    community.current_tags,
    fleet.dry_run,
    fusion.registry_as_of,
    fusion.fleet_transponders,
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame, run: bool = False) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            if run:
                df.collect()
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def get_max_shuffle_rows(df: DataFrame) -> int:
    """Return the maximum number of rows written by any single shuffle in the executed plan of `df`."""

    def get_subtree_max(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return get_subtree_max(node.plan())
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return max(
            [
                rows_written,
                *(
                    get_subtree_max(node.children().apply(i))
                    for i in range(node.children().size())
                ),
            ]
        )

    return get_subtree_max(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, sample, plan_of, query
):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition",
        plan_of(query(spark, sample.dir)),
    )


def test_consolidation_scans_once_with_column_and_partition_pruning(
    spark, sample, plan_of
):
    positions_df = filter_by_day_range(
        adsb.store_positions(spark, sample.dir),
        "export_date",
        DayRange(date(2026, 3, 2), date(2026, 3, 4)),
    )
    plan = plan_of(consolidation.consolidate_airframes(positions_df), run=True)
    (read_schema,) = re.findall(r"ReadSchema: (\S+)", plan)
    assert read_schema.count(":") == 9
    assert re.search(r"PartitionFilters: \[[^\]]*2026-03-02[^\]]*2026-03-03", plan)


def test_consolidation_uses_skew_join_for_hot_icao(spark, plan_of):
    positions_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id DIV 6)) AS icao",
        "DATE '1970-01-01' AS export_date",
        "timestamp_seconds(id) AS event_time",
        "string(id) AS r",
        "IF(id % 50 = 0, '', 'T1') AS t",
        *(
            f"'x' AS {name}"
            for name in (
                "db_flags",
                "own_op",
                "build_year",
                "descr",
                "aircraft_category",
            )
        ),
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        airframe_days_df = consolidation.consolidate_airframes(positions_df)
        assert "skew=true" in plan_of(airframe_days_df, run=True)
        assert airframe_days_df.filter("icao = 'hot'").first().r == "0"


def test_join_aggregates_splits_skewed_partition(spark, plan_of):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id DIV 10) AS key", "id"
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        counts_df = df.groupBy("key").count()
        assert "skew=true" not in plan_of(df.join(counts_df, "key", "left"), run=True)
        assert "skew=true" in plan_of(join_aggregates(df, counts_df, ["key"]), run=True)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_aggregates_broadcasts_only_with_hint(spark, plan_of, how):
    df = spark.range(10).selectExpr("explode(sequence(id, id + 10000000)) AS key")
    counts_df = df.groupBy("key").count()
    assert "Broadcast" not in plan_of(join_aggregates(df, counts_df, ["key"], how))
    assert "BuildRight" in plan_of(
        join_aggregates(df, F.broadcast(counts_df), ["key"], how)
    )


def test_registry_check_does_not_broadcast_registry_or_form_tags(
    spark, awkward, plan_of
):
    plan = plan_of(fusion.registry_check(spark, awkward.dir))
    assert not re.search(r"BroadcastHashJoin .*\b(key|tag_name)#", plan)


def test_record_linkage_does_not_broadcast_identifier_or_clue_joins(
    spark, awkward, plan_of, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        record_linkage,
        "materialize",
        lambda df: captured_dfs.append(df) or workspace.materialize(df),
    )
    learning.record_linkage(spark, awkward.dir)
    # Force a new plan, because the final adaptive plan omits joins that turned out to be empty.
    plans = "".join(plan_of(df.select("*")) for df in captured_dfs)
    joins = re.findall(r"(\w+Join) .*?\b(identifier|clue)#", plans)
    assert set(joins) == {("SortMergeJoin", "identifier"), ("SortMergeJoin", "clue")}


def test_record_linkage_broadcasts_only_patterns(spark, awkward, plan_of, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        record_linkage,
        "materialize",
        lambda df: captured_dfs.append(df) or workspace.materialize(df),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        plans = plan_of(
            learning.record_linkage(spark, awkward.dir), run=True
        ) + "".join(map(plan_of, captured_dfs))
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)#", plans)) <= {"given"}


def test_record_linkage_combines_only_shared_spelling_variants(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        record_linkage,
        "materialize",
        lambda df: captured_dfs.append(df) or workspace.materialize(df),
    )
    # Build synthetic registry and submission data.
    serials = [str(3**power)[:12] for power in range(30, 230)] + ["TWIN00A", "TWIN00B"]
    history = [
        {
            "row_pos": row_pos,
            "download_date": date(2026, 1, 1),
            "registration_number": f"Q{serial}",
        }
        | {
            "airframe_id": f"M|X|{serial}",
            "aircraft_model": "X",
            "serial_number": serial,
            "registrant_name": "OWNER",
        }
        for row_pos, serial in enumerate(serials * 5)
    ]
    records = [
        {"registration_number": f"Q{serial}", "tags": {"serial_number": serial[1:]}}
        for serial in serials[:12]
    ]
    records += [
        {"tags": {"serial_number": serial}} for serial in ("TWIN00C", "TWXN00B")
    ]
    submissions = [
        {"file_path": f"{n}.json", "content": json.dumps(record)}
        for n, record in enumerate(records)
    ]
    tables = write_tables(
        tmp_path, registry_published=history, submission_files=submissions
    )
    links = {
        row.file_path: row.linked_airframe_id
        for row in learning.record_linkage(spark, tables.dir).collect()
    }
    expected = [*(f"M|X|{serial}" for serial in serials[:12]), None, "M|X|TWIN00B"]
    assert links == {f"{n}.json": airframe_id for n, airframe_id in enumerate(expected)}
    assert (
        len(serials)
        < get_max_shuffle_rows(captured_dfs[-1])
        <= sum(len(serial) + 1 for serial in serials)
    )


def test_stream_refresh_does_not_broadcast_file_list(
    spark, awkward, tmp_path, plan_of, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        fleet_streams,
        "materialize",
        lambda df: captured_dfs.append(df) or workspace.materialize(df),
    )
    input_dir = files.write_page_files(
        tmp_path / "inbox", awkward.rows("flight_pages")[:1]
    )
    fleet_streams.stream_refresh(
        spark, input_dir, str(tmp_path / "out"), DEFAULT_RUN_TIME
    )
    plans = "".join(plan_of(df.select("*")) for df in captured_dfs)
    # Expect one join for deferred pages and one for newly arrived pages.
    assert re.findall(r"(\w+Join) \[path#", plans) == ["SortMergeJoin"] * 2


def test_broadcast_if_small_respects_row_limit(spark, plan_of):
    joined_dfs = {
        limit: spark.range(10**9).join(broadcast_if_small(spark.range(5), limit), "id")
        for limit in (4, 5)
    }
    assert "Broadcast" in plan_of(joined_dfs[5])
    assert "Broadcast" not in plan_of(joined_dfs[4])


def test_repartition_small_scan_skips_shuffle_with_enough_partitions(spark, plan_of):
    assert "Exchange" in plan_of(
        repartition_small_scan(spark.range(0, 100, numPartitions=1))
    )
    assert "Exchange" not in plan_of(
        repartition_small_scan(spark.range(0, 100, numPartitions=100))
    )


def test_manifest_does_not_open_trace_files(spark, awkward, tmp_path, plan_of):
    documents_df = list_traces(
        spark, files.write_trace_files(tmp_path, awkward.rows("trace_docs"))
    )
    assert not re.search(
        "content|Python|Arrow", plan_of(traces.build_aircraft_manifest(documents_df))
    )


def test_catalog_search_prunes_nested_schema(spark, sample, plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: (\S+)", plan_of(fleet.search(spark, sample.dir))
    )
    assert re.findall(r"(\w+):(?:string|int)", read_schema) == [
        "airline",
        "registration",
        "full_name",
        "total_seats",
        "wifi",
    ]


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        workspace.get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert workspace.get_shared_folder(make_stub_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_session("yarn", {}))
