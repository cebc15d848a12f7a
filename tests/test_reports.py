"""Tests for report jobs, the dashboard and the full analysis. The CSV exports are synthetic."""

import math
from datetime import date

import pandas as pd
import pytest

from footfall.__main__ import main
from footfall.plans import __main__ as single_jobs
from footfall.plans import (
    anomalies,
    cohorts,
    dashboard,
    exports,
    funnels,
    segments,
    volume,
)
from footfall.plans.anomalies_sql import PRICE_ANOMALIES, SUSPICIOUS_USERS
from footfall.plans.cohorts_sql import RETENTION_MATRIX
from footfall.plans.full_analysis import run_analysis
from footfall.plans.funnels_sql import PURCHASE_FUNNEL
from footfall.plans.preparation import csv_round_trip
from footfall.plans.preparation_sql import INGEST_PROFILE
from footfall.plans.segments_sql import SEGMENT_DISTRIBUTION
from tests.jobs import JOBS_WITH_SQL
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_sorted_rows,
    run_duckdb_query,
    write_files,
)

EXPECTED_OUTPUTS = {
    "processed_events",
    "funnel_analysis",
    "retention_matrix",
    "rfm_segments",
    "user_clusters",
    "suspicious_users",
    "price_anomalies",
    "anomalies_isolation_forest",
    "time_series_anomalies",
}

CSV_EXPORTS = {
    "web/a.csv": "user_id,event_type,event_time,price,note\n1,view,2024-01-01 10:00:00,5,hi\n1,cart,junk,5,\n",
    "web/b.csv": "note,price,timestamp,event_type,user_id\n"
    "hi,5.0,2024-01-01T11:00:00+01:00,view,1\n,NA,2024-01-01 10:00:00,view,\n",
    "web/old/c.csv": "user_id,event_type,timestamp,price\n9,view,2024-01-01 10:00:00,1\n",
    "kiosk/2024/a.csv": "user_id,event_type,timestamp\n1,огляд,2024-01-01 12:00:00\n",
    "legacy/a.csv": "visitor,event_type,timestamp\n1,view,2024-01-01 12:00:00\n",
    "notes/a.txt": "nothing to load\n",
}


def written(report_dir):
    return pd.concat(
        [
            pd.read_csv(file, dtype=str, keep_default_na=False)
            for file in sorted(report_dir.glob("*.csv"))
        ]
    )


def query_scalar(sql, data_dir):
    return run_duckdb_query(sql, data_dir)[0][0]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (funnels.funnel_report, "funnel_analysis"),
        (cohorts.retention_matrix_report, "retention_matrix"),
        (segments.rfm_segments_report, "rfm_segments"),
        (anomalies.suspicious_users_report, "suspicious_users"),
        (anomalies.price_anomalies_report, "price_anomalies"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_report_overwrites_existing_output(spark, small_dir, tmp_path, job, name):
    write_files(tmp_path, {f"{name}/part-stale.csv": "stale\n1\n"})
    result = job(spark, small_dir, str(tmp_path))
    report = written(tmp_path / name)
    assert len(report) == result.count() > 0
    assert set(result.columns) <= set(report.columns) and "stale" not in report.columns


def test_suspicious_users_report_is_sorted_by_descending_risk(
    spark, shop_dir, tmp_path, as_if_large
):
    anomalies.suspicious_users_report(spark, shop_dir, str(tmp_path))
    risk_scores = written(tmp_path / "suspicious_users").risk_score
    assert risk_scores.nunique() > 1 and risk_scores.is_monotonic_decreasing


def test_empty_report_includes_header(spark, small_dir, tmp_path):
    volume.daily_volume_report(spark, small_dir, str(tmp_path))
    report = written(tmp_path / "time_series_anomalies")
    assert report.empty and "rolling_mean" in report.columns


def test_export_directories_are_listed_validated_and_loaded(spark, tmp_path, logged):
    input_dir = write_files(tmp_path, CSV_EXPORTS)
    expected_inventory = [
        ("kiosk", 1, 1, True, 1),
        ("legacy", 1, 1, False, 1),
        ("notes", 1, 0, False, 0),
        ("web", 3, 2, False, 4),
    ]
    assert (
        collect_sorted_rows(exports.export_inventory(spark, input_dir))
        == expected_inventory
    )
    null_counts = exports.validate_exports(spark, input_dir).where("null_rows > 0")
    assert collect_sorted_rows(null_counts) == [
        ("legacy", "user_id", False, 1, False),
        ("web", "user_id", True, 1, True),
    ]
    assert (
        "Dataset legacy lacks the columns ['user_id']; it has ['visitor', 'event_type', 'timestamp']"
        in logged.text
    )
    assert collect_sorted_rows(
        exports.load_exports(spark, input_dir).groupBy("dataset").count()
    ) == [
        ("kiosk", 1),
        ("legacy", 1),
        ("web", 4),
    ]
    assert "web/a.csv, raw_rows=2" in logged.text and "missing_times=1" in logged.text


def test_processes_valid_datasets_and_skips_invalid_ones(spark, tmp_path, logged):
    input_dir = write_files(tmp_path / "in", CSV_EXPORTS)
    exports.process_exports(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(
        exports.process_exports(spark, input_dir, str(tmp_path / "out"))
    ) == [
        (
            "kiosk",
            1,
            "огляд",
            timestamp_at(hours=12),
            None,
            None,
            "1_1",
            date(2024, 1, 1),
            12,
            0,
            1,
            1,
        ),
        (
            "web",
            1,
            "view",
            timestamp_at(hours=10),
            5,
            None,
            "1_1",
            date(2024, 1, 1),
            10,
            0,
            1,
            1,
        ),
    ]
    assert written(tmp_path / "out" / "web" / "processed_events").note.tolist() == [
        "hi"
    ]
    assert "Dataset notes has no CSV files" in logged.text
    assert "Dataset web: 4 records, 1 without a valid time" in logged.text


def test_dashboard_matches_individual_analyses(spark, data_dir):
    *_, event_count, user_count, session_count = run_duckdb_query(
        INGEST_PROFILE, data_dir
    )[0]
    conversion_rate = query_scalar(
        f"SELECT 100 * min(users) / max(users) FROM ({PURCHASE_FUNNEL})", data_dir
    )
    retention_rate = query_scalar(
        f"SELECT avg(month_1) FROM ({RETENTION_MATRIX})", data_dir
    )
    flagged_users = collect_sorted_rows(dashboard.anomalous_users(spark, data_dir))
    assert [user_id for user_id, rule_flag, _ in flagged_users if rule_flag] == sorted(
        row[0] for row in run_duckdb_query(SUSPICIOUS_USERS, data_dir)
    )
    assert (
        0
        < sum(forest_flag for *_, forest_flag in flagged_users)
        <= math.ceil(0.05 * user_count)
    )
    assert_same_rows(
        dashboard.kpi_summary(spark, data_dir),
        [
            (
                user_count,
                event_count,
                conversion_rate,
                event_count / session_count,
                retention_rate,
                len(flagged_users),
            )
        ],
    )

    drop_off_rate = query_scalar(
        f"SELECT drop_off_rate FROM ({PURCHASE_FUNNEL}) WHERE step = 'cart'", data_dir
    )
    segment, segment_size = run_duckdb_query(
        f"{SEGMENT_DISTRIBUTION} ORDER BY users DESC, segment", data_dir
    )[0]
    assert [
        finding
        for _, finding in collect_sorted_rows(
            dashboard.key_insights(spark, data_dir), "position", "finding"
        )
    ] == [
        f"The first critical drop-off is at cart ({drop_off_rate:.1f}%)",
        f"The largest segment is {segment} ({segment_size} users)",
        f"Mean retention after one month is {retention_rate:.1f}%",
        f"{len(flagged_users)} users show possible anomalies",
    ]


def test_dashboard_without_events(spark, eventless_dir):
    assert collect_sorted_rows(dashboard.kpi_summary(spark, eventless_dir)) == [
        (0, 0, None, None, None, 0)
    ]
    assert ("There is no retention data",) in collect_sorted_rows(
        dashboard.key_insights(spark, eventless_dir), "finding"
    )


def test_full_analysis_summary_matches_written_reports(
    spark, data_dir, tmp_path, logged
):
    reloaded_dir = str(tmp_path / "reloaded")
    results_dir = tmp_path / "results"
    csv_round_trip(spark, data_dir, str(tmp_path / "export")).write.parquet(
        f"{reloaded_dir}/shop_events.parquet"
    )
    write_files(results_dir, {"rfm_segments/part-stale.csv": "user_id\n1\n"})
    summary = run_analysis(
        spark, str(tmp_path / "export"), str(results_dir)
    ).description.first()

    reports = {
        report_dir.name: written(report_dir) for report_dir in results_dir.iterdir()
    }
    assert set(reports) == EXPECTED_OUTPUTS
    *_, event_count, user_count, session_count = run_duckdb_query(
        INGEST_PROFILE, reloaded_dir
    )[0]
    assert summary.total_events == len(reports["processed_events"]) == event_count
    assert (
        summary.total_sessions
        == reports["processed_events"].session_id.nunique()
        == session_count
    )
    assert (
        summary.total_users
        == summary.segmented_users
        == len(reports["rfm_segments"])
        == user_count
    )
    assert summary.clustered_users == len(reports["user_clusters"]) == user_count
    assert summary.n_clusters == reports["user_clusters"].cluster.nunique()
    assert summary.funnel_buyers == query_scalar(
        f"SELECT min(users) FROM ({PURCHASE_FUNNEL})", reloaded_dir
    )
    assert (
        summary.cohorts
        == len(reports["retention_matrix"])
        == len(run_duckdb_query(RETENTION_MATRIX, reloaded_dir))
    )
    assert (
        summary.suspicious_users
        == len(reports["suspicious_users"])
        == len(run_duckdb_query(SUSPICIOUS_USERS, reloaded_dir))
    )
    assert (
        summary.price_anomalies
        == len(reports["price_anomalies"])
        == len(run_duckdb_query(PRICE_ANOMALIES, reloaded_dir))
    )
    assert (
        summary.forest_anomalies
        == len(reports["anomalies_isolation_forest"])
        <= math.ceil(0.05 * user_count)
    )
    assert summary.volume_anomalies == len(reports["time_series_anomalies"]) == 0
    assert (
        "avg_session_length=" in logged.text and "The largest segment is" in logged.text
    )


def test_cli_runs_without_prices_and_validates_clustering_sample(
    spark, tmp_path, logged, configure
):
    configure({"spark.sql.session.timeZone": "UTC"})
    lines = [
        f"{n % 40},{'purchase' if n % 3 else 'look'},{timestamp_at(hours=n * n % 2000)}"
        for n in range(300)
    ]
    input_dir = write_files(
        tmp_path / "in", {"a.csv": "\n".join(["Visitor,event_type,timestamp", *lines])}
    )
    options = "--alias Visitor=user_id --steps look purchase --max-fitted-users 25 --max-clusters 4".split()
    assert main([input_dir, str(tmp_path / "out"), *options]) == 0
    assert {
        report_dir.name for report_dir in (tmp_path / "out").iterdir()
    } == EXPECTED_OUTPUTS - {"price_anomalies"}
    assert written(tmp_path / "out" / "funnel_analysis").step.tolist() == [
        "look",
        "purchase",
    ]
    assert len(written(tmp_path / "out" / "user_clusters")) == 40
    assert "Clustering sample:\n  metric=" in logged.text


def test_cli_reports_nonstandard_ids_and_timestamps_unless_configured(
    spark, tmp_path, logged, configure
):
    configure({"spark.sql.session.timeZone": "UTC"})
    lines = [
        "90071992547409931.0,view,2024-01-01",
        "90071992547409931,purchase,2024-01-01 00:10",
    ]
    lines += ["a-7,view,1704067200.5", "8,view,1e99"]
    input_dir = write_files(
        tmp_path / "in", {"a.csv": "\n".join(["user_id,event_type,timestamp", *lines])}
    )
    assert main([input_dir, str(tmp_path / "out")]) == 0
    assert (
        "column user_id has 2 unreadable" in logged.text
        and "none of its 4 records is usable" in logged.text
    )

    options = [
        "--text-ids",
        "--epoch-unit",
        "s",
        "--time-format",
        "yyyy-MM-dd",
        "--time-format",
        "yyyy-MM-dd HH:mm",
    ]
    assert main([input_dir, str(tmp_path / "out"), *options]) == 0
    assert "column timestamp has 1 unreadable" in logged.text
    assert sorted(
        written(tmp_path / "out" / "processed_events")[
            ["session_id", "timestamp"]
        ].values.tolist()
    ) == [
        ["90071992547409931_1", "2024-01-01 00:00:00.000000"],
        ["90071992547409931_1", "2024-01-01 00:10:00.000000"],
        ["a-7_1", "2024-01-01 00:00:00.500000"],
    ]
    assert written(tmp_path / "out" / "user_clusters").user_id.tolist() == [
        "90071992547409931"
    ]


def test_audit_counts_unparseable_fields_and_saves_their_records(
    spark, tmp_path, logged
):
    files = {
        "web/a.csv": "user_id,price,note\n 1 ,inf,a\nguest,free,b\n2\n3,1e2,d\n",
        "web/b.csv": "Event_Time,note\n",
    }
    assert collect_sorted_rows(
        exports.audit_export_fields(
            spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
        )
    ) == [
        ("web", "web/a.csv", "price", 1, 1, 2, "inf"),
        ("web", "web/a.csv", "user_id", 0, 3, 1, "guest"),
        ("web", "web/b.csv", "timestamp", 0, 0, 0, None),
    ]
    assert written(tmp_path / "out" / "web" / "unreadable_records").values.tolist() == [
        [" 1 ", "inf", "a", "", "web/a.csv", "price"],
        ["guest", "free", "b", "", "web/a.csv", "user_id, price"],
    ]
    assert "Dataset web: column price has 2 unreadable" in logged.text


def test_full_analysis_without_valid_events(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"a.csv": "user_id,event_type,timestamp,price\n1,view,junk,1\n"},
    )
    assert set(
        run_analysis(spark, input_dir, str(tmp_path / "out"))
        .description.drop("n_clusters")
        .first()
    ) == {0}


def test_cli_reports_error_for_invalid_input(spark, tmp_path, capsys, configure):
    configure({"spark.sql.session.timeZone": "UTC"})
    write_files(tmp_path, CSV_EXPORTS)
    for dataset, expected_error in [
        ("absent", "No such file"),
        ("notes", "No CSV files"),
        ("legacy", "lacks the columns"),
    ]:
        assert main([str(tmp_path / dataset), str(tmp_path / "out")]) == 1
        assert expected_error in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_cli_lists_and_runs_individual_jobs(
    spark, small_dir, tmp_path, capsys, configure
):
    configure({"spark.sql.session.timeZone": "UTC"})
    assert set(JOBS_WITH_SQL) < set(single_jobs.discover_jobs().values())
    with pytest.raises(SystemExit):
        single_jobs.main(["--help"])
    assert "Users per segment, largest first." in " ".join(
        capsys.readouterr().out.split()
    )

    assert (
        single_jobs.main(
            [
                "funnel_report",
                small_dir,
                "--to",
                str(tmp_path),
                "--save",
                str(tmp_path / "saved"),
            ]
        )
        == 0
    )
    assert (
        len(written(tmp_path / "funnel_analysis"))
        == spark.read.parquet(str(tmp_path / "saved")).count()
        == 3
    )
