"""Tests for approximate aggregates and ML models: exact checks where possible, quality thresholds otherwise."""

import math
import random
import re
import statistics
from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from aeroledger.adsb import profiles
from aeroledger.adsb import queries as adsb
from aeroledger.learning import queries as learning
from tests.support.awkward import DAY, MIDNIGHT
from tests.support.data import assert_same_rows, to_rows, write_tables
from tests.support.plain import grouped


def flying(positions: list[dict]) -> list[dict]:
    non_null_rows = (
        row for row in positions if None not in (row["alt_baro"], row["ground_speed"])
    )
    return [
        row
        for row in non_null_rows
        if not row["on_ground"] and math.isfinite(row["ground_speed"])
    ]


def group_airborne_positions_by_icao(positions: list[dict]) -> dict[str, list[dict]]:
    return {
        icao: rows
        for icao, rows in grouped(flying(positions), lambda row: row["icao"]).items()
        if len(rows) >= 5
    }


def drop_column(rows: list[dict], column: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name != column} for row in rows
    ]


def read_report(output_dir) -> list[dict]:
    return pq.read_table(output_dir / "report").to_pylist()


def test_type_envelope_rank_error_is_within_one_percent(spark, data):
    positions_by_type = grouped(
        (row for row in flying(data.rows("positions")) if row["t"]),
        lambda row: row["t"],
    )
    result = to_rows(adsb.type_envelopes(spark, data.dir))
    assert {row["type_code"]: row["points"] for row in result} == {
        code: len(rows) for code, rows in positions_by_type.items()
    }
    for row in result:
        for metric, column in (("altitude", "alt_baro"), ("speed", "ground_speed")):
            values = np.array(
                [point[column] for point in positions_by_type[row["type_code"]]]
            )
            for percentile in (50, 95):
                estimate = row[f"{metric}_p{percentile}"]
                assert estimate in values
                assert (
                    (values < estimate).mean()
                    <= percentile / 100 + 0.01
                    <= (values <= estimate).mean() + 0.02
                )


def test_approximate_distinct_counts_are_accurate_at_high_cardinality(spark):
    positions_df = spark.range(180_000).selectExpr(
        "string(id % 60000 + id DIV 60000 * 20000) AS icao",
        "date_add(DATE '2026-03-01', int(id DIV 60000) * 4) AS export_date",
        "timestamp_seconds(unix_date(export_date) * 86400L) AS event_time",
        "'T1' AS t",
    )
    rows = to_rows(
        profiles.estimate_distinct_aircraft(positions_df)
        .filter("all_types")
        .orderBy("day")
    )
    assert [row["aircraft_day"] for row in rows] == pytest.approx(
        3 * [60_000], rel=0.03
    )
    assert [row["aircraft_week"] for row in rows] == pytest.approx(
        [60_000, 80_000, 80_000], rel=0.03
    )
    doubled_df = (
        profiles.estimate_distinct_aircraft(
            positions_df.union(positions_df).repartition(7)
        )
        .filter("all_types")
        .orderBy("day")
    )
    assert drop_column(to_rows(doubled_df), "row_count") == drop_column(
        rows, "row_count"
    )


def test_category_model_predicts_training_label_for_every_airborne_aircraft(
    spark, data
):
    positions = data.rows("positions")
    positions_by_icao = grouped(positions, lambda row: row["icao"])
    expected = []
    for icao in group_airborne_positions_by_icao(positions):
        label_counts = Counter(
            row["aircraft_category"]
            for row in positions_by_icao[icao]
            if row["aircraft_category"]
        )
        label = max(sorted(label_counts), key=label_counts.get, default=None)
        expected.append(
            {"icao": icao, "label": label, "held_out": icao.endswith(tuple("048c"))}
        )
    result = to_rows(learning.missing_category(spark, data.dir))
    assert_same_rows(drop_column(result, "predicted"), expected)
    training_labels = {row["label"] for row in expected if not row["held_out"]} - {None}
    assert {row["predicted"] for row in result} <= (training_labels or {None})


def test_category_model_beats_baseline_without_label_leakage(spark, sample, tmp_path):
    result = to_rows(learning.missing_category(spark, sample.dir, str(tmp_path)))
    holdout_rows = [row for row in result if row["held_out"] and row["label"]]
    accuracy = statistics.mean(row["predicted"] == row["label"] for row in holdout_rows)
    assert (
        accuracy
        >= max(Counter(row["label"] for row in holdout_rows).values())
        / len(holdout_rows)
        + 0.2
    )
    assert read_report(tmp_path)[0]["accuracy"] == pytest.approx(accuracy)

    holdout_icaos = {row["icao"] for row in holdout_rows}
    relabelled_rows = [
        row | {"aircraft_category": "XX"} if row["icao"] in holdout_icaos else row
        for row in sample.rows("positions")
    ]
    rerun_df = learning.missing_category(
        spark,
        write_tables(tmp_path / "relabelled", positions=relabelled_rows[::-1]).dir,
    )
    assert_same_rows(rerun_df.drop("label"), drop_column(result, "label"))


def test_year_model_predicts_within_training_range_for_every_current_record(
    spark, data
):
    snapshots = data.rows("registry_snapshots")
    latest_date = max((row["download_date"] for row in snapshots), default=None)
    expected = []
    for registration, record in {
        r["registration_number"]: r
        for r in snapshots
        if r["download_date"] == latest_date
    }.items():
        year_match = re.fullmatch(
            r"(\d{4})(\.0)?", (record["manufacturing_year"] or "").strip()
        )
        year = (
            int(year_match[1])
            if year_match and 1900 <= int(year_match[1]) <= 2030
            else None
        )
        held_out = registration.endswith(tuple("0123456"))
        expected.append(
            {
                "registration_number": registration,
                "known_year": year,
                "held_out": held_out,
            }
        )
    result = to_rows(learning.manufacturing_year(spark, data.dir))
    assert_same_rows(drop_column(result, "predicted_year"), expected)
    training_years = [
        row["known_year"]
        for row in expected
        if row["known_year"] and not row["held_out"]
    ]
    assert all(
        min(training_years) <= row["predicted_year"] <= max(training_years)
        for row in result
    )


def test_year_model_beats_baseline_without_label_leakage(spark, sample, tmp_path):
    result = to_rows(learning.manufacturing_year(spark, sample.dir, str(tmp_path)))
    holdout_rows = [row for row in result if row["held_out"] and row["known_year"]]
    median_year = statistics.median(
        row["known_year"] for row in result if row["known_year"] and not row["held_out"]
    )
    mae = statistics.mean(
        abs(row["predicted_year"] - row["known_year"]) for row in holdout_rows
    )
    assert mae < 0.5 * statistics.mean(
        abs(median_year - row["known_year"]) for row in holdout_rows
    )
    assert read_report(tmp_path)[0]["mean_absolute_error"] == pytest.approx(mae)

    holdout_registrations = {row["registration_number"] for row in holdout_rows}
    records = sample.rows("registry_snapshots")
    relabelled_rows = [
        (
            row | {"manufacturing_year": "1900"}
            if row["registration_number"] in holdout_registrations
            else row
        )
        for row in records
    ]
    rerun_df = learning.manufacturing_year(
        spark,
        write_tables(
            tmp_path / "falsified", registry_snapshots=relabelled_rows[::-1]
        ).dir,
    )
    assert_same_rows(rerun_df.drop("known_year"), drop_column(result, "known_year"))


def test_models_return_defaults_without_training_rows(spark, tmp_path):
    position = {
        "icao": "abc000",
        "event_time": MIDNIGHT,
        "on_ground": False,
        "alt_baro": 1,
        "ground_speed": 1.0,
    }
    record = {
        "registration_number": "Q0",
        "download_date": DAY,
        "manufacturing_year": "1999",
    }
    tables = write_tables(
        tmp_path,
        positions=5 * [position | {"aircraft_category": "A1"}],
        registry_snapshots=[record],
    )
    assert [
        row.predicted for row in learning.missing_category(spark, tables.dir).collect()
    ] == [None]
    assert [
        row.predicted_year
        for row in learning.manufacturing_year(spark, tables.dir).collect()
    ] == [None]
    assert [
        row.cluster for row in learning.usage_clusters(spark, tables.dir).collect()
    ] == [0]


def test_category_model_predicts_same_label_with_single_training_aircraft(
    spark, tmp_path
):
    position = {
        "event_time": MIDNIGHT,
        "on_ground": False,
        "alt_baro": 1,
        "ground_speed": 1.0,
    }
    positions = 5 * [
        position | {"icao": "abc001", "aircraft_category": "A1"},
        position | {"icao": "abc002"},
    ]
    predictions_df = learning.missing_category(
        spark, write_tables(tmp_path, positions=positions).dir
    )
    assert [row.predicted for row in predictions_df.collect()] == ["A1", "A1"]


def test_usage_features_are_exact(spark, data):
    expected = [
        {
            "icao": icao,
            "mean_altitude": statistics.fmean(row["alt_baro"] for row in rows),
            "mean_speed": statistics.fmean(row["ground_speed"] for row in rows),
            "active_days": len({row["event_time"].date() for row in rows}),
        }
        for icao, rows in group_airborne_positions_by_icao(
            data.rows("positions")
        ).items()
    ]
    result = to_rows(learning.usage_clusters(spark, data.dir))
    assert_same_rows(drop_column(result, "cluster"), expected)
    assert {row["cluster"] for row in result} <= set(range(6))


def test_usage_clusters_are_compact_converged_and_deterministic(
    spark, sample, tmp_path
):
    result = to_rows(learning.usage_clusters(spark, sample.dir, str(tmp_path)))
    features = np.array(
        [
            [row["mean_altitude"], row["mean_speed"], row["active_days"]]
            for row in result
        ]
    )
    features = (features - features.mean(0)) / features.std(0)

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [features[labels == label].mean(0) for label in np.unique(labels)]
        )
        return ((features[:, None] - centroids) ** 2).sum(2)

    def kmeans_cost(seed: int) -> float:
        initial_centroids = features[
            np.random.default_rng(seed).choice(len(features), 6, replace=False)
        ]
        labels = ((features[:, None] - initial_centroids) ** 2).sum(2).argmin(1)
        for _ in range(50):
            labels = squared_distances(labels).argmin(1)
        return squared_distances(labels).min(1).sum()

    clusters = np.unique([row["cluster"] for row in result], return_inverse=True)[1]
    assert squared_distances(clusters)[
        np.arange(len(features)), clusters
    ].sum() <= 1.25 * min(map(kmeans_cost, range(10)))
    assert (squared_distances(clusters).argmin(1) == clusters).mean() >= 0.98
    assert {
        row["cluster"]: row["aircraft"] for row in read_report(tmp_path)
    } == Counter(row["cluster"] for row in result)
    reordered_tables = write_tables(
        tmp_path / "reordered", positions=sample.rows("positions")[::-1]
    )
    assert_same_rows(learning.usage_clusters(spark, reordered_tables.dir), result)


def test_identity_anomalies_flag_only_airliner_reporting_light_type(spark, tmp_path):
    gauss = random.Random(1).gauss
    flights = [(f"a{i}", "LIGHT", 5000, 110) for i in range(20)] + [
        ("wrong", "LIGHT", 36_000, 450)
    ]
    flights += [(f"b{i}", "HEAVY", 36_000, 450) for i in range(20)] + [
        ("rare", "RARE", 100, 20)
    ]
    positions = [
        {
            "icao": icao,
            "t": type_code,
            "export_date": DAY,
            "event_time": MIDNIGHT + timedelta(minutes=minute),
        }
        | {
            "on_ground": False,
            "alt_baro": int(gauss(altitude_ft, 800)),
            "ground_speed": gauss(speed_knots, 8),
        }
        for icao, type_code, altitude_ft, speed_knots in flights
        for minute in range(8)
    ]
    scores_by_icao = {
        row["icao"]: row
        for row in to_rows(
            learning.identity_anomalies(
                spark, write_tables(tmp_path, positions=positions).dir
            )
        )
    }
    assert len(scores_by_icao) == len(flights)
    assert [icao for icao, row in scores_by_icao.items() if row["suspect"]] == ["wrong"]
    assert scores_by_icao["rare"]["score"] is None


def test_linkage_meets_precision_threshold_on_holdout_files(spark, sample, tmp_path):
    result = to_rows(learning.record_linkage(spark, sample.dir, str(tmp_path)))
    finding_counts = Counter(row["finding"] for row in result if row["held_out"])
    precision = finding_counts["confirmed"] / (
        finding_counts["confirmed"] + finding_counts["disputed"]
    )
    assert precision >= 0.85
    assert any(row["finding"] == "recovered" for row in result)
    (report,) = read_report(tmp_path)
    assert report["precision"] == pytest.approx(precision)
    # Most submissions lack a serial number and many have no descriptive tags, so the second threshold matters more.
    assert report["coverage"] >= 0.1 and report["coverage_with_serial_number"] >= 0.85


def test_linkage_recovers_missing_identifiers_and_flags_mismatches(spark, tmp_path):
    history = [
        {
            "row_pos": i,
            "download_date": DAY,
            "registration_number": f"Q{i}",
            "airframe_id": f"M|X|{i}",
        }
        | {
            "aircraft_model": "X-1",
            "serial_number": f"sn {i}",
            "registrant_name": "ONE TRUSTEE",
        }
        for i in range(30)
    ]
    # These submissions are synthetic.
    contents = {
        f"{n}": f'{{"registration_number": "Q{n}", "tags": {{"serial_number": "SN-{n}"}}}}'
        for n in range(25)
    }
    contents["nameless"] = '{"tags": {"serial_number": "sn27"}}'
    contents["mistaken"] = (
        '{"registration_number": "Q1", "tags": {"serial_number": "sn28"}}'
    )
    for i, serial in enumerate(str(3**power)[:7] for power in range(20, 40)):
        history.append(
            history[0] | {"row_pos": 100 + i, "registration_number": f"R{i}"}
        )
        history[-1] |= {"airframe_id": f"M|Y|{serial}", "serial_number": serial}
        registration_field = f'"registration_number": "R{i}", ' if i else ""
        contents[f"typo{i}"] = (
            f'{{{registration_field}"tags": {{"serial_number": "{serial[:3]}X{serial[4:]}"}}}}'
        )
    long_serial_row = {
        "row_pos": 200,
        "registration_number": "L",
        "airframe_id": "M|Z|LONG",
        "serial_number": "AB12" * 30,
    }
    history.append(history[0] | long_serial_row)
    contents["long"] = (
        f'{{"tags": {{"serial_number": "X{long_serial_row["serial_number"]}"}}}}'
    )
    contents["vague"] = '{"tags": {"model": "X-1", "operator": "One Trustee"}}'
    files = [
        {"file_path": f"{name}.json", "content": content}
        for name, content in contents.items()
    ]
    tables = write_tables(tmp_path, registry_published=history, submission_files=files)
    links = {
        row.file_path: (row.finding, row.linked_airframe_id)
        for row in learning.record_linkage(spark, tables.dir).collect()
    }
    assert links["3.json"] == ("confirmed", "M|X|3")
    assert links["nameless.json"] == ("recovered", "M|X|27")
    assert links["mistaken.json"] == ("disputed", "M|X|28")
    assert links["typo0.json"] == ("recovered", "M|Y|3486784")
    assert links["long.json"] == ("recovered", "M|Z|LONG")
    assert links["vague.json"] == ("unlinked", None)
