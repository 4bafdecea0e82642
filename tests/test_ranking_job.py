"""Test the ranking job and its report against hand-computed results, both directly and through the CLI."""

import csv
import json
from types import SimpleNamespace

import numpy as np
import pytest

from tests.support import INF, NAN, make_df, trip, collect_tuples, write_parquet
from tipscope import cli
from tipscope.jobs.rank import run_ranking
from tipscope.operators import report
from tipscope.operators.ranking import (
    Weighting,
    compare_rankings,
    get_top_zones,
    with_position,
)
from tipscope.plans.rankings import job_both
from tipscope.sources.rankings import RANKING_SCHEMA

LOOKUP = "LocationID,Borough,Zone\n1,North,Alpha\n2,North,Old\n2,South,Beta\n3,,Gamma\n"
TRIPS = [
    trip(1, "2024-01-01 08:05", 10, 2),
    trip(1, "2024-01-02 08:40", 20, 2),
    trip(1, "2024-01-01 08:59:59", 0, 5),
    trip(1, "2024-01-01 17:00", 10, 5),
    trip(2, "2024-01-01 09:00", 8, 2),
    trip(2, None, 4, 1),
    trip(3, "2024-01-01 23:59:59", None, 3),
    trip(3, "2024-01-01 00:00", 10, None),
    trip(9, "2024-01-01 12:00", -5, -1),
    trip(9, "2024-01-01 12:30", 10, -1),
    trip(None, "2024-01-01 06:00", 10, 10),
]
# Zone 2 ranks first by trip. Zone 1 ranks first by hour, where its single high-tip trip carries half the weight.
EXPECTED = {
    "trip": [
        (2, "South", "Beta", 25.0, 2),
        (1, "North", "Alpha", 20.0, 4),
        (3, None, "Gamma", 0.0, 2),
        (9, "Unknown", "Unknown", -5.0, 2),
    ],
    "hour": [
        (1, "North", "Alpha", 30.0, 2),
        (2, "South", "Beta", 25.0, 2),
        (3, None, "Gamma", 0.0, 2),
        (9, "Unknown", "Unknown", -5.0, 1),
    ],
}
HEADER = ["PULocationID", "Borough", "Zone", "avg_tip_pct", "count"]


@pytest.fixture
def case(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    (tmp_path / "zones.csv").write_text(LOOKUP)
    trips_path = write_parquet(tmp_path / "in" / "trips.parquet", TRIPS)
    output_dir = tmp_path / "out"
    return SimpleNamespace(
        paths=[trips_path, str(tmp_path / "zones.csv"), str(output_dir / "top")],
        out=output_dir,
    )


def read_single_part_file(folder):
    (part_file,) = (
        path for path in folder.iterdir() if not path.name.startswith((".", "_SUCCESS"))
    )
    return part_file.read_text().splitlines()


def means(spark, mean_by_zone):
    return make_df(
        spark,
        [(zone, None, None, mean, 1) for zone, mean in mean_by_zone.items()],
        RANKING_SCHEMA,
    )


@pytest.mark.parametrize(
    "job, weightings", [(1, ["trip"]), (2, ["hour"]), (3, ["trip", "hour"])]
)
def test_each_job_writes_rankings_in_descending_order(case, capsys, job, weightings):
    assert cli.main(["rank", *case.paths, str(job)]) == 0
    assert len(list(case.out.iterdir())) == 2 * len(weightings)
    for weighting in weightings:
        rows = EXPECTED[weighting]
        assert list(
            csv.reader(read_single_part_file(case.out / f"top_by_{weighting}.csv"))
        ) == [
            HEADER,
            *(["" if value is None else str(value) for value in row] for row in rows),
        ]
        assert list(
            map(
                json.loads, read_single_part_file(case.out / f"top_by_{weighting}.json")
            )
        ) == [
            {name: value for name, value in zip(HEADER, row) if value is not None}
            for row in rows
        ]
    labels = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert labels == [f"by {weighting}" for weighting in weightings] + [
        "ratio",
        "difference",
    ] * (job == 3)


def test_rerun_overwrites_partial_output(spark, case):
    for name in ("top_by_trip.csv", "top_by_trip.json"):
        (case.out / name / "_temporary").mkdir(parents=True)
        (case.out / name / "part-stale").write_text("half a line")
    run_ranking(spark, *case.paths, job=1, k=1)
    assert read_single_part_file(case.out / "top_by_trip.csv")[1:] == [
        "2,South,Beta,25.0,2"
    ]
    assert len(read_single_part_file(case.out / "top_by_trip.json")) == 1


def test_invalid_ids_are_ranked_when_drop_invalid_is_false(spark, case):
    result = run_ranking(spark, *case.paths, drop_invalid=False, formats=["json"])
    assert sorted(path.name for path in case.out.iterdir()) == [
        "top_by_hour.json",
        "top_by_trip.json",
    ]
    for weighting in Weighting:
        assert result.rankings[weighting].collect() == [
            (-1, "Unknown", "Unknown", 100.0, 1),
            *EXPECTED[weighting],
        ]


@pytest.mark.parametrize("extra", [[], ["0"], ["4"], ["both"], ["1", "--top", "0"]])
def test_invalid_arguments_print_usage_and_write_nothing(case, capsys, extra):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["rank", *case.paths, *extra])
    assert "usage:" in capsys.readouterr().err
    assert not case.out.exists()


def test_missing_input_prints_error_and_writes_nothing(case, capsys):
    assert cli.main(["rank", case.paths[0] + ".absent", *case.paths[1:], "3"]) == 1
    assert "absent" in capsys.readouterr().err
    assert not case.out.exists()


def test_report_command_reads_saved_ranking(case, capsys):
    cli.main(["rank", *case.paths, "2"])
    assert (
        cli.main(
            ["report", str(case.out / "top_by_hour.json"), "--top", "1", "--bins", "2"]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "Alpha" in stdout
        and "Beta" not in stdout
        and "South" in stdout
        and "12.5" in stdout
    )


def test_report_prints_every_borough(spark, tmp_path, capsys):
    rows = (
        dict(zip(HEADER, (zone, f"borough {zone}.", "zone", 10.0, 1)))
        for zone in range(150)
    )
    (tmp_path / "ranking.json").write_text("\n".join(map(json.dumps, rows)))
    assert cli.main(["report", str(tmp_path / "ranking.json")]) == 0
    stdout = capsys.readouterr().out
    assert all(f"borough {zone}." in stdout for zone in range(150))


def test_job_both_reports_timings(spark, small_folder, capsys):
    job_both(spark, small_folder)
    assert "ratio: " in capsys.readouterr().err


@pytest.mark.parametrize("job", ["top", "mixed-top"])
def test_stream_command_matches_batch_ranking(case, tmp_path, job):
    assert (
        cli.main(
            [
                "stream",
                job,
                str(tmp_path / "in"),
                str(case.out),
                "--lookup",
                case.paths[1],
            ]
        )
        == 0
    )
    assert (
        read_single_part_file(case.out / "top_by_hour.csv")[1] == "1,North,Alpha,30.0,2"
    )


def test_alert_stream_requires_history_only_on_first_run(spark, case, tmp_path):
    command = ["stream", "alerts", str(tmp_path / "in"), str(case.out)]
    history_path = write_parquet(tmp_path / "history.parquet", [trip(tip=3.0)])
    assert [
        cli.main(command),
        cli.main([*command, "--history", history_path]),
        cli.main(command),
    ] == [1, 0, 0]
    assert collect_tuples(
        spark.read.parquet(str(case.out / "alerts")).select("tip_pct", "threshold")
    ) == [(50.0, 30.0)]


def test_query_command_accepts_listed_parameters(spark, case, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "[holdout_start=2023-10-01]" in capsys.readouterr().out
    command = [
        "query",
        "complete_zone_hour_grid",
        str(tmp_path / "in"),
        "--save",
        str(case.out),
        "--set",
    ]
    for start, expected_count in (("2023-02-01", 4 * 24), ("2023-01-01", 0)):
        assert cli.main([*command, f"holdout_start={start}"]) == 0
        assert spark.read.parquet(str(case.out)).count() == expected_count


@pytest.mark.parametrize(
    "command",
    [
        "stream top in out",
        "stream daily in out --history old",
        "query route_tips data --output out",
        "query sampled_zone_means data --set seed=x",
        "query sampled_zone_means data --set size=1",
    ],
)
def test_incompatible_arguments_exit_before_session_starts(monkeypatch, command):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit, match="2"):
        cli.main(command.split())


def test_nan_sorts_first_in_ranking_and_last_in_report(spark):
    ranking = means(spark, {5: 1.0, 3: 1.0, 7: NAN, 8: INF})
    assert [row.pulocationid for row in get_top_zones(ranking, 3).collect()] == [
        7,
        8,
        3,
    ]
    assert collect_tuples(
        report.get_top_ranked_zones(ranking).select("position", "pulocationid")
    ) == [(1, 8), (2, 3), (3, 5), (4, 7)]


def test_means_tie_despite_floating_point_summation_error(spark):
    ranking = means(
        spark,
        {1: 0.3 + 0.2 + 0.1, 2: 0.1 + 0.2 + 0.3, 3: 0.6 + 1e-11, 4: 0.0, 5: 1e-300},
    )
    assert [row.pulocationid for row in get_top_zones(ranking).collect()] == [
        3,
        1,
        2,
        5,
        4,
    ]


def test_positions_tie_at_six_decimals(spark):
    ranking = means(
        spark, {1: -INF, 2: 16.0 - 1e-8, 3: 16.0 + 1e-8, 4: 16.00001, 5: INF, 6: NAN}
    )
    assert [row[1] for row in collect_tuples(with_position(ranking))] == [
        6,
        5,
        4,
        2,
        3,
        1,
    ]


def test_compare_rankings_uses_relative_tolerance(spark):
    left = means(spark, {1: 1e6, 2: NAN, 3: INF, 4: 3.0, 5: 1.0})
    right = means(spark, {1: 1e6 + 1e-4, 2: NAN, 3: 1.0, 4: 1.0, 6: 1.0})
    assert collect_tuples(
        compare_rankings(left, right).select("pulocationid", "delta", "status")
    ) == [
        (1, 0.0, "equal"),
        (2, 0.0, "equal"),
        (3, INF, "different"),
        (4, 2.0, "different"),
        (5, None, "left_only"),
        (6, None, "right_only"),
    ]


@pytest.mark.parametrize(
    "values, bins",
    [([0, 5, 10], 2), ([5, 5], 20), ([n / 10 for n in range(3, 24)], 20)],
)
def test_histogram_matches_numpy(spark, values, bins):
    histogram = collect_tuples(
        report.compute_mean_histogram(
            means(spark, dict(enumerate([*values, NAN, INF]))), bins
        )
    )
    frequencies, edges = np.histogram(values, bins)
    assert histogram == list(zip(range(bins), edges, edges[1:], frequencies))
